"""Default dates for the predefined queries, based on business year 2024."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from tillbook.settings import Period
from tillbook.sources.store import Archive
from tillbook.workspace import new_checkpoint_path

COMPANY = "Kezomi Fabrics & Co"
YEAR = 2024
# Timestamp of the stock export, in UTC.
NOW = datetime(2025, 1, 1)

# The reporting season: its bounds in the shop's local time, then the period in UTC.
SEASON_START = datetime(2024, 3, 1, 9)
SEASON_END = datetime(2024, 11, 30, 18)
SEASON = Period.from_local(SEASON_START, SEASON_END)

# The last three weeks, for which orders, payments and moves are all fetched from the ERP.
FETCH_PERIOD = Period(datetime(2024, 12, 11), NOW)

# Training cutoffs: models train on earlier data, and the rest of the year is held out for evaluation.
FORECAST_START = date(2024, 11, 4)
RECOMMEND_AT = datetime(2024, 10, 1)


def open_archive(spark: SparkSession, out_dir: str | None) -> Archive:
    """Open the archive in `out_dir`, defaulting to a new one in the shared checkpoint directory."""
    return Archive(spark, out_dir or new_checkpoint_path(spark))
