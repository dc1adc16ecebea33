"""Tests for processing report requests and writing or overwriting reports in the archive."""

from datetime import datetime
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import request
from tillbook.plans import reports
from tillbook.sources.store import Archive

SEASON_REQUEST = request("sales", "2024-03-01 9:00:00", "2024-11-30 18:00:00")
JUNE_REQUEST = request("sales", "2024-06-01 0:00:00", "2024-06-02 0:00:00")
BAGS = dict(product_variants=[dict(category="BAGS")], pos_lines=[dict(category="BAGS")])


def count_commits(archive: Archive, folder: str) -> int:
    return len(list(Path(archive.folder, folder).rglob("*.json")))


def test_later_request_overwrites_report_with_special_characters_in_name(
    spark, tmp_path, archive
):
    product_name = 'A/B: 100% "x"=\\..\n🌸' * 70
    base_request = request(
        "movement", "2024-06-01 9:00:00", "2024-06-02 9:00:00", product=product_name
    )
    other_request = {**base_request, "end_date": "2024-06-03"}
    stock_tables = dict(product_variants=[dict(name=product_name)], stock_moves=[{}])
    for run_no, requests in enumerate(
        [
            [base_request, other_request],
            [
                base_request,
                other_request,
                base_request,
                {**other_request, "location": "Nowhere"},
            ],
        ]
    ):
        data_dir = made_up.write_tables(
            tmp_path / str(run_no), report_requests=requests, **stock_tables
        )
        outcomes_df = reports.run_report_queue(spark, data_dir, archive.folder)
    assert [row.outcome for row in outcomes_df.orderBy("request_id").collect()] == [
        "replaced",
        "filed",
        "filed",
        "empty",
    ]
    assert_same_rows(
        archive.reports("movement").read().select("request_id", "report").collect(),
        [
            (2, f"{product_name} Movement (01 Jun 24 - 03 Jun 24)"),
            (3, f"{product_name} Movement (01 Jun 24 - 02 Jun 24)"),
        ],
    )


def test_empty_sales_report_overwrites_only_same_period(
    spark, tmp_path, archive, empty_dir
):
    data_dir = made_up.write_tables(tmp_path / "exports", **BAGS)
    start = datetime(2024, 6, 1)
    for input_dir, end_day in [(data_dir, 2), (data_dir, 3), (empty_dir, 2)]:
        report_df = reports.sales_report(
            spark, input_dir, start, start.replace(day=end_day), archive.folder
        )
    assert report_df.where("section_no = 1").select("title", "row_no").collect() == [
        ("Products", 0)
    ]
    products_df = archive.reports("sales").read().where("heading = 'Product'")
    assert products_df.select("month", "report", "text").collect() == [
        ("Jun 24", "01 Jun 24 - 03 Jun 24", "Bag")
    ]


def test_image_links_fall_back_to_local_paths_without_cloud_drive(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, picture_files=[dict(path="BAGS/Bag.jpg")], drive_files=None, **BAGS
    )
    images_df = reports.sales_report(spark, data_dir).where("heading = 'Image'")
    assert images_df.select("text", "picture").collect() == [
        ("file:///BAGS/Bag.jpg", "BAGS/Bag.jpg")
    ]


def test_inventory_report_overwrites_only_same_month(
    spark, tmp_path, archive, empty_dir
):
    data_dir = made_up.write_tables(tmp_path / "exports", **BAGS)
    for input_dir, month in [(data_dir, 5), (data_dir, 6), (empty_dir, 5)]:
        reports.inventory_report(
            spark, input_dir, datetime(2024, month, 15), archive.folder
        )
    assert archive.reports("inventory").read().select("month", "report").collect() == [
        ("Jun 24", "Inventory List")
    ]


def test_empty_result_clears_stored_product_sales(spark, tmp_path, archive):
    no_sales_request = {**JUNE_REQUEST, "start_time": "20:00:00"}
    for run_no, (requests, expected_count) in enumerate(
        [([JUNE_REQUEST], 1), ([JUNE_REQUEST, no_sales_request], 0)]
    ):
        data_dir = made_up.write_tables(
            tmp_path / str(run_no), report_requests=requests, **BAGS
        )
        assert (
            reports.requested_sales_reports(spark, data_dir, archive.folder).count()
            == expected_count
        )
