"""Helpers to generate exports with many overlapping reports on the same products and to measure shuffle size."""

from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

from tests import made_up


def write_overlapping_reports(
    output_dir: Path, num_reports: int, num_products: int
) -> str:
    """Write synthetic exports in which every product has a picture and one sale, on a day that all reports cover."""
    end_dates = (
        date(2024, 6, 2) + timedelta(days=offset) for offset in range(num_reports)
    )
    return made_up.write_tables(
        output_dir,
        report_requests=[
            made_up.request("sales", "2024-06-01 9:00:00", f"{end_date} 9:00:00")
            for end_date in end_dates
        ],
        product_variants=[dict(category="BAGS")],
        pos_lines=[
            dict(label=f"B{index:05d}", category="BAGS", price_total=index)
            for index in range(num_products)
        ],
        picture_files=[
            dict(path=f"BAGS/B{index:05d}.gif") for index in range(num_products)
        ],
    )


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    """Run `job` in a local session and return the total size of the new shuffle files it leaves on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
        return sizes

    sizes_before = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )
