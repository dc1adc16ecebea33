"""Queries on the product catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.defaults import open_archive
from tillbook.reports.requests import find_unknown_products
from tillbook.retail import catalog
from tillbook.retail.search_index import SearchIndex
from tillbook.sources.tables import Tables

SEARCH_TEXTS = ("lace", "(RED", "100%", "_b", "É", "")


def variant_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product pick list: each variant's label (including its colour), category and unit."""
    tables = Tables(spark, data_dir)
    return catalog.build_variant_catalog(
        tables.product_variants, tables.attribute_values
    )


def search_products(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SEARCH_TEXTS
) -> DataFrame:
    """Find the variants whose label contains each search string, ignoring case."""
    return catalog.search(variant_catalog(spark, data_dir), texts)


def indexed_product_search(
    spark: SparkSession,
    data_dir: str,
    texts: Sequence[str] = SEARCH_TEXTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the persisted trigram index from the catalog and use it to run the same search as `search_products`."""
    return (
        SearchIndex(open_archive(spark, out_dir))
        .refresh(variant_catalog(spark, data_dir))
        .search(texts)
    )


def search_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best catalog match for each unrecognized product in the report requests."""
    catalog_df = variant_catalog(spark, data_dir)
    return catalog.find_best_matches(
        catalog_df,
        find_unknown_products(Tables(spark, data_dir).report_requests, catalog_df),
    )


def attribute_values_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the colours and sizes that catalog labels reference, flagging any that are missing."""
    tables = Tables(spark, data_dir)
    return catalog.count_value_usage(tables.product_variants, tables.attribute_values)


def category_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit that the sales report assumes per category and the number of variants using a different one."""
    return catalog.audit_category_units(Tables(spark, data_dir).product_variants)
