"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests import made_up
from tillbook import cli
from tillbook.sources.responses import save_responses
from tillbook.sources.tables import Tables

JUNE_ARGS = ["--start", "2024-06-01", "--end", "2024-07-01"]


def test_list_prints_queries_with_descriptions(capsys):
    cli.main(["list"])
    assert "sales_by_variant: What sold in a period" in capsys.readouterr().out


def test_query_rejects_unknown_name(small_dir):
    with pytest.raises(SystemExit):
        cli.main(["query", "profit", "--input", small_dir])


def test_query_prints_results(spark, small_dir, capsys):
    cli.main(["query", "payment_summary", "--input", small_dir])
    assert "TOTAL" in capsys.readouterr().out


def test_query_writes_requested_format(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "payment_summary",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    (csv_file,) = Path(
        capsys.readouterr().out.removeprefix("written to ").strip()
    ).glob("*.csv")
    header, *rows = csv_file.read_text().splitlines()
    assert header == "position,name,total" and len(rows) == 4


def test_ingest_loads_saved_responses_into_typed_tables(
    table, archive, tmp_path, capsys
):
    save_responses(
        table("erp_responses", made_up.answer({"id": 7}, {"id": False})),
        str(tmp_path / "answers"),
    )
    cli.main(
        ["ingest", "--input", str(tmp_path / "answers"), "--output", archive.folder]
    )
    assert "orders: 1 rows, 1 set aside" in capsys.readouterr().out
    assert archive.table("orders").read().first().order_id == 7


def test_pictures_writes_listing_as_export_table_and_detects_moves(spark, tmp_path):
    (tmp_path / "pictures" / "BAGS").mkdir(parents=True)
    (tmp_path / "pictures" / "BAGS" / "Bag.jpg").write_bytes(b"x")
    cli.main(
        ["pictures", "--input", str(tmp_path / "pictures"), "--output", str(tmp_path)]
    )
    assert Tables(spark, str(tmp_path)).picture_files.first().path == "BAGS/Bag.jpg"

    (tmp_path / "pictures" / "BAGS").rename(tmp_path / "pictures" / "PURSES")
    new_dir = tmp_path / "later"
    cli.main(
        [
            "pictures",
            "--input",
            str(tmp_path / "pictures"),
            "--output",
            str(new_dir),
            "--since",
            str(tmp_path),
        ]
    )
    changes_df = spark.read.parquet(str(new_dir / "picture_changes.parquet")).select(
        "path", "change", "moved_from"
    )
    assert changes_df.collect() == [("PURSES/Bag.jpg", "moved", "BAGS/Bag.jpg")]


def test_sales_report_defaults_to_current_shift(archive, tmp_path):
    exports = made_up.write_tables(
        tmp_path / "exports", pos_sessions=[dict(start_at="2024-05-31 23:30")]
    )
    cli.main(
        [
            "sales",
            "--input",
            exports,
            "--output",
            archive.folder,
            "--now",
            "2024-06-01 14:00",
        ]
    )
    periods_df = archive.reports("sales").read().select("month", "period").distinct()
    assert periods_df.collect() == [
        ("Jun 24", "01 Jun 24_12-30 AM - 01 Jun 24_03-00 PM")
    ]


def test_print_renders_archived_inventory_report(archive, tmp_path):
    exports = made_up.write_tables(
        tmp_path / "exports", product_variants=[dict(category="BAGS")]
    )
    cli.main(
        [
            "inventory",
            "--input",
            exports,
            "--output",
            archive.folder,
            "--now",
            "2024-06-01",
        ]
    )
    path_args = ["--input", archive.folder, "--output", str(tmp_path / "printed")]
    cli.main(["print", "inventory", "Jun 24", "Inventory List", *path_args])
    html = "".join(
        part.read_text() for part in sorted((tmp_path / "printed").glob("part-*"))
    )
    assert "<h2>Bags-Shop</h2>" in html and "<td>Bag</td><td>0.0 Units</td>" in html
    with pytest.raises(SystemExit, match="no inventory report"):
        cli.main(["print", "inventory", "May 24", "Inventory List", *path_args])


def printed(archive) -> str:
    (html_file,) = Path(archive.folder).glob("printed/*/*.html")
    return html_file.read_text()


def test_inventory_report_filters_by_category_and_location(archive, tmp_path):
    quants = [
        dict(product_id=key, category=name, location="WH/Stock")
        for key, name in enumerate("ABC", start=1)
    ]
    variants = [dict(category=name) for name in "ABC"]
    exports = made_up.write_tables(
        tmp_path / "exports", product_variants=variants, stock_quants=quants
    )
    options = [
        "--categories",
        "C",
        "A",
        "--locations",
        "warehouse",
        "--company",
        "Ada & Sons",
        "--now",
        "2024-06-01",
    ]
    cli.main(["inventory", "--input", exports, "--output", archive.folder, *options])
    assert re.findall("<h1>(.*)</h1><p>(.*)</p><h2>(.*)</h2>", printed(archive)) == [
        ("Ada &amp; Sons", "01 Jun 24", f"{name}-Warehouse") for name in "CA"
    ]


def test_movement_report_derives_period_from_saved_session_responses(archive, tmp_path):
    sessions = [
        dict(id=1, start_at="2024-05-01 08:00:00"),
        dict(id=2, start_at="2024-06-01 08:00:00"),
    ]
    exports = made_up.write_tables(
        tmp_path / "exports",
        product_variants=[{}],
        stock_quants=[dict(quantity=4)],
        stock_moves=[dict(ts="2024-05-31"), dict(qty=2)],
        erp_responses=[made_up.answer(*sessions, model="pos.session")],
        pos_sessions=None,
        report_requests=None,
    )
    options = [
        "--input",
        exports,
        "--output",
        archive.folder,
        "--now",
        "2024-06-02 10:00",
    ]
    cli.main(["movement", "Bag", *options])
    assert "<p>01 Jun 24_09-00 AM - 02 Jun 24_11-00 AM</p><h2>Bag</h2>" in printed(
        archive
    )
    assert re.findall("<td>(.*?)</td>", printed(archive)) == [
        "2024-06-01 12:00:00",
        "",
        "--",
        "2.00",
        "4.00",
    ]
    with pytest.raises(SystemExit, match="unknown_product"):
        cli.main(["movement", "Bug", *options])


@pytest.mark.parametrize(
    ("command", "own_figure"),
    [
        (["sales", *JUNE_ARGS], "<td>5.00</td>"),
        (["inventory"], "5.0 Units"),
        (["movement", "Bag", *JUNE_ARGS], "<td>5.00</td>"),
    ],
)
def test_single_report_filters_by_company(archive, tmp_path, command, own_figure):
    def make_company_rows(column: str) -> list[dict]:
        return [{"company_id": 1, column: 700}, {"company_id": 2, column: 5}]

    exports = made_up.write_tables(
        tmp_path / "exports",
        product_variants=[dict(category="BAGS")],
        pos_payments=make_company_rows("amount"),
        stock_quants=[
            row | {"category": "BAGS"} for row in make_company_rows("quantity")
        ],
        stock_moves=make_company_rows("qty"),
    )
    cli.main(
        [*command, "--input", exports, "--output", archive.folder, "--companies", "2"]
    )
    assert own_figure in printed(archive) and "70" not in printed(archive)


def test_loads_raw_json_response_files(archive, tmp_path):
    (tmp_path / "answers").mkdir()
    (tmp_path / "answers" / "values.json").write_text(
        '{"result": [{"id": 7, "display_name": "Red"}]}'
    )
    path_args = ["--input", str(tmp_path / "answers"), "--output", archive.folder]
    cli.main(["answers", "product.template.attribute.value", *path_args])
    assert archive.table("fetched_attribute_values").read().collect() == [
        ("values.json", 1, 7, "Red")
    ]


def test_search_reuses_index_without_reading_exports(archive, tmp_path, capsys):
    exports = made_up.write_tables(
        tmp_path / "exports", product_variants=[dict(name="Soft Lace"), {}]
    )
    cli.main(["search", "bag", "--input", exports, "--output", archive.folder])
    cli.main(
        [
            "search",
            "LACE",
            "--input",
            str(tmp_path / "absent"),
            "--output",
            archive.folder,
        ]
    )
    assert re.findall(r"Bag|Soft Lace", capsys.readouterr().out) == ["Bag", "Soft Lace"]


def test_ledger_writes_csv_for_requested_month(archive, tmp_path):
    moves = [dict(ts="2024-03-05"), dict(ts="2024-04-05", qty=3)]
    exports = made_up.write_tables(
        tmp_path / "exports", stock_moves=moves, stock_quants=[dict(quantity=4)]
    )
    cli.main(["ledger", "2024-03", "--input", exports, "--output", archive.folder])
    lines = [
        x
        for file in Path(archive.folder).glob("handover/*/csv/*.csv")
        for x in file.read_text().splitlines()[1:]
    ]
    assert [line.rpartition(",")[2] for line in lines] == ["7.000"]
