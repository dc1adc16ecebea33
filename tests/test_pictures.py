"""Test picture matching and link selection against hand-computed results."""

import pytest

from tillbook.retail import pictures


@pytest.fixture
def products(table):
    labels = [
        "Bag (Black)",
        "Bag (Blue)",
        "Tote (Red)",
        "Cap (Red)",
        "Cap (Blue)",
        "Hat",
        "İpek",
    ]
    return pictures.get_products_from_sales(
        table("pos_lines", *(dict(label=label, category="BAGS") for label in labels))
    )


@pytest.fixture
def files(table):
    paths = [
        "BAGS/Bag (Black).jpg",
        "bags/TOTE2.png",
        "Unsorted/Cap (Red).jpg",
        "Unsorted/Hut 1.jpg",
        "BAGS/İPEK.jpg",
    ]
    return table("picture_files", *(dict(path=path) for path in paths))


def test_matching_prefers_same_colour_and_category_folder(products, files):
    assert {
        row.label: (row.tier, row.path)
        for row in pictures.match_pictures(products, files).collect()
    } == {
        "Bag (Black)": (1, "BAGS/Bag (Black).jpg"),
        "Bag (Blue)": (2, "BAGS/Bag (Black).jpg"),
        "Tote (Red)": (2, "bags/TOTE2.png"),
        "Cap (Red)": (3, "Unsorted/Cap (Red).jpg"),
        "Cap (Blue)": (4, "Unsorted/Cap (Red).jpg"),
        "Hat": (None, None),
        "İpek": (1, "BAGS/İPEK.jpg"),
    }


def test_plans_move_of_misplaced_picture_to_category_folder(products, files):
    moves_df = pictures.plan_moves(products, files)
    assert moves_df.collect() == [
        ("Unsorted/Cap (Red).jpg", "BAGS/Cap (Red).jpg", 1, False)
    ]


def test_fuzzy_matching_detects_file_name_typo(products, files):
    assert pictures.find_unused_pictures(products, files).collect() == [
        ("Unsorted/Hut 1.jpg", 1)
    ]
    assert pictures.find_fuzzy_matches(products, files).collect() == [
        ("hat", 1, "Unsorted/Hut 1.jpg")
    ]


def test_links_prefer_cloud_url_and_fall_back_to_local_file(table, products, files):
    names = ["Bag (Black).jpg", "Bag.jpg", "Hat.jpg"]
    drive_files_df = table(
        "drive_files",
        dict(file_id="folder", name="BAGS", is_folder=True),
        *(
            dict(file_id=name, name=name, parent_id="folder", url=f"cloud:{name}")
            for name in names
        ),
    )
    links = {
        row.label: (row.source, row.link)
        for row in pictures.picture_links(products, files, drive_files_df).collect()
    }
    assert links["Bag (Black)"] == ("variant", "cloud:Bag (Black).jpg")
    assert links["Bag (Blue)"] == ("base", "cloud:Bag.jpg")
    assert links["Tote (Red)"] == ("local", "file:///bags/TOTE2.png")
    assert links["Hat"] == ("none", "no image")


def test_links_work_without_a_drive_listing(products, files):
    assert {
        row.source for row in pictures.picture_links(products, files).collect()
    } == {"local", "none"}
