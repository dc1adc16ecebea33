"""Queries on product pictures stored locally and in the cloud drive."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.retail import drive, pictures
from tillbook.retail.catalog import get_distinct_categories
from tillbook.sources.tables import Tables


def picture_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each picture's folder, file name, stem, extension and local link."""
    return pictures.build_manifest(Tables(spark, data_dir).picture_files)


def match_product_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sold product to a picture, preferring its colour variant and its category folder."""
    tables = Tables(spark, data_dir)
    return pictures.match_pictures(
        pictures.get_products_from_sales(tables.pos_lines), tables.picture_files
    )


def resolve_picture_links(
    spark: SparkSession, data_dir: str, use_drive: bool = True
) -> DataFrame:
    """Resolve each sold product's picture link, using the cloud copy and falling back to the local file."""
    tables = Tables(spark, data_dir)
    drive_files = tables.if_present("drive_files") if use_drive else None
    return pictures.picture_links(
        pictures.get_products_from_sales(tables.pos_lines),
        tables.picture_files,
        drive_files,
    )


def plan_picture_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the moves that put misplaced pictures in their product's category folder. No files are moved."""
    tables = Tables(spark, data_dir)
    return pictures.plan_moves(
        pictures.get_products_from_sales(tables.pos_lines), tables.picture_files
    )


def unused_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return picture files that are not a match candidate for any sold product."""
    tables = Tables(spark, data_dir)
    return pictures.find_unused_pictures(
        pictures.get_products_from_sales(tables.pos_lines), tables.picture_files
    )


def near_miss_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match products without a picture to unused files by name, at an edit distance of one."""
    tables = Tables(spark, data_dir)
    return pictures.find_fuzzy_matches(
        pictures.get_products_from_sales(tables.pos_lines), tables.picture_files
    )


def drive_link_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cloud drive links keyed by category folder and file stem."""
    tables = Tables(spark, data_dir)
    return drive.build_link_index(
        tables.drive_files, get_distinct_categories(tables.pos_lines)
    )


def drive_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local picture folders with the cloud drive and list files that need uploading, differ or are remote-only."""
    tables = Tables(spark, data_dir)
    return drive.build_sync_plan(tables.picture_files, tables.drive_files)


def drive_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the flat drive listing into full paths and flag entries in the trash."""
    return drive.resolve_full_paths(Tables(spark, data_dir).drive_files)
