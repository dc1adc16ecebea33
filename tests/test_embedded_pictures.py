"""Tests for linked and embedded images in HTML sales reports. Files are synthetic; some are deliberately corrupt."""

import base64
import hashlib
from html.parser import HTMLParser
from pathlib import Path

import pytest

from tests import made_up
from tillbook import cli

GIF = bytes.fromhex(
    "47494638396101000100800000000000ffffff2c00000000010001000002024401003b"
)
JPEG = b"\xff\xd8\xff\xe0" + bytes(range(256)) * 9000 + b"\xff\xd9"
CLOUD_URL = "https://drive.example.invalid/?id=1&view=2"
# Maps each product label to (image path, file content). The content is None if the file does not exist.
SOLD_PRODUCT_IMAGES = {
    'A<"&\n#%>': ('BAGS/A<"&\n#%> é.gif', GIF),
    "Bag (Blue)": ("BAGS/Bag.txt", JPEG),
    "Bag (Red)": ("BAGS/Bag.txt", JPEG),
    "Cut": ("BAGS/Cut.jpg", JPEG[:-2]),
    "Empty": ("BAGS/Empty.jpg", b""),
    "Gone": ("BAGS/Gone.jpg", None),
    "Note": ("BAGS/Note.jpg", b"no picture"),
    "Unseen": (None, None),
    "_DSC1": ("BAGS/_DSC1.gif", GIF),
}


class ParsedHtml(HTMLParser):
    """Parses the rendered report and collects the attributes of its link and image elements, grouped by tag."""

    def __init__(self, archive):
        super().__init__()
        self.tags = {tag: [] for tag in ("a", "img", "image", "use")}
        (html_file,) = Path(archive.folder).glob("printed/*/*.html")
        self.feed(html_file.read_text())

    def handle_starttag(self, tag, attrs):
        self.tags.get(tag, []).append(dict(attrs))

    def embedded(self) -> list[bytes]:
        images = {
            f"#{image['id']}": base64.b64decode(image["href"].partition(",")[2])
            for image in self.tags["image"]
        }
        return [images[use["href"]] for use in self.tags["use"]]


@pytest.fixture
def folder(tmp_path) -> Path:
    (category_dir := tmp_path / "my pictures #1" / "BAGS").mkdir(parents=True)
    for path, content in SOLD_PRODUCT_IMAGES.values():
        if content is not None:
            (category_dir.parent / path).write_bytes(content)
    return category_dir.parent


@pytest.fixture
def exports(tmp_path) -> str:
    return made_up.write_tables(
        tmp_path / "exports",
        report_requests=[
            made_up.request("sales", "2024-06-01 9:00:00", "2024-06-02 9:00:00")
        ],
        product_variants=[dict(category="BAGS")],
        pos_lines=[dict(label=label, category="BAGS") for label in SOLD_PRODUCT_IMAGES],
        picture_files=[
            dict(path=path) for path in dict(SOLD_PRODUCT_IMAGES.values()) if path
        ],
        drive_files=[
            dict(file_id="1", name="BAGS", is_folder=True),
            dict(file_id="2", name="Bag (Red).jpg", parent_id="1", url=CLOUD_URL),
        ],
    )


def test_sales_command_embeds_images_and_links_to_source_files(
    archive, exports, folder
):
    period_args = ["--start", "2024-06-01", "--end", "2024-06-02"]
    cli.main(
        [
            "sales",
            "--input",
            exports,
            "--output",
            archive.folder,
            *period_args,
            "--embed",
            str(folder),
        ]
    )
    document = ParsedHtml(archive)
    assert document.embedded() == [GIF, JPEG, JPEG, GIF]
    assert document.tags["a"][1]["href"] == (folder / "BAGS/Bag.txt").as_uri()
