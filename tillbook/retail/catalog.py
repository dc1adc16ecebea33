"""Product catalog: labels, units of measure, search and variant history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from tillbook.functions.labels import variant_label
from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_row_number, with_running_values
from tillbook.operators.shaping import top_row_per_key
from tillbook.operators.text_matching import join_on_substring
from tillbook.workspace import checkpoint

# The ERP's product types that are goods rather than services.
STOCKABLE_TYPES = ("consu", "product")

_TRACKED_COLUMNS = ("name", "category", "list_price")


def with_first_value_id(variants: DataFrame) -> DataFrame:
    """Add `value_id`, the variant's first attribute value. Labels ignore any additional values."""
    return variants.withColumn("value_id", get("value_ids", 0))


def with_attribute_name(variants: DataFrame, attribute_values: DataFrame) -> DataFrame:
    """Add the `display_name` of each variant's first attribute value, or null if it has none."""
    return lookup_join(
        with_first_value_id(variants),
        attribute_values.select("value_id", "display_name"),
        ["value_id"],
        "left",
    )


def build_variant_catalog(
    variants: DataFrame, attribute_values: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each variant's `product` label, category and unit, plus any `extra_columns`."""
    product = variant_label(col("name"), col("display_name")).alias("product")
    return with_attribute_name(variants, attribute_values).select(
        "product_id", product, "category", "uom", *extra_columns
    )


def filter_values_used_in_labels(
    attribute_values: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return the attribute values used in at least one variant label."""
    return attribute_values.join(
        with_first_value_id(variants).select("value_id").distinct(),
        "value_id",
        "left_semi",
    )


def count_value_usage(variants: DataFrame, attribute_values: DataFrame) -> DataFrame:
    """Count the variant labels that reference each attribute value, and flag whether the value was `found`."""
    references = with_first_value_id(variants).where(col("value_id").isNotNull())
    counts = references.groupBy("value_id").agg(count("*").alias("variant_count"))
    known_values = attribute_values.select(
        "value_id", lit(True).alias("found"), "display_name"
    )
    return counts.join(known_values, "value_id", "left").fillna({"found": False})


def get_category_units(variants: DataFrame) -> DataFrame:
    """Return the unit that sales assume for each category, taken from the variant with the lowest id."""
    valid_variants = variants.dropna(subset=["category", "uom"])
    return valid_variants.groupBy("category").agg(
        min_by("uom", "product_id").alias("uom")
    )


def audit_category_units(variants: DataFrame) -> DataFrame:
    """Return each category's assumed unit and the number of its variants that use a different one."""
    counts_by_unit = (
        variants.where(col("category").isNotNull())
        .groupBy("category", "uom")
        .agg(count("*").alias("variants"), F.min("product_id").alias("first_id"))
    )
    return counts_by_unit.groupBy("category").agg(
        min_by("uom", "first_id").alias("uom"),
        F.sum("variants").alias("variant_count"),
        count("*").alias("unit_count"),
        (F.sum("variants") - min_by("variants", "first_id")).alias(
            "other_unit_variants"
        ),
    )


def with_variant_count(categories: DataFrame, variants: DataFrame) -> DataFrame:
    """Add `variant_count`, the number of variants in each `category`."""
    counts = variants.groupBy("category").agg(count("*").alias("variant_count"))
    return lookup_join(categories, counts, ["category"], "left").fillna(
        {"variant_count": 0}
    )


def filter_by_categories(df: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    """Return the rows in the given categories, or all rows if `categories` is None."""
    return (
        df if categories is None else df.where(col("category").isin(list(categories)))
    )


def get_distinct_categories(df: DataFrame) -> DataFrame:
    """Return the distinct non-null categories in `df`."""
    return df.select("category").dropna().distinct()


def filter_stockable(products: DataFrame) -> DataFrame:
    """Return the variants or base products that can be stocked."""
    return products.where(col("product_type").isin(*STOCKABLE_TYPES))


def with_product_status(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `product_status` (`blank`, `unknown` or `found`) by matching `product` exactly against the catalog."""
    labels = catalog.select("product").distinct().withColumn("_listed", lit(True))
    status = (
        when(coalesce("product", lit("")) == "", "blank")
        .when(col("_listed").isNull(), "unknown")
        .otherwise("found")
    )
    return (
        lookup_join(requests, labels, ["product"], "left")
        .withColumn("product_status", status)
        .drop("_listed")
    )


def search(catalog: DataFrame, search_texts: Sequence[str]) -> DataFrame:
    """Find the variants matching each of a few search texts, using a literal, case-insensitive substring match on labels."""
    return (
        catalog.withColumn("_folded", lower("product"))
        .withColumn(
            "search_text",
            explode(lit(list(dict.fromkeys(search_texts))).cast("array<string>")),
        )
        .where(col("_folded").contains(lower("search_text")))
        .select("search_text", "product_id", "product")
    )


def find_best_matches(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """For each `search_text` in `searches`, return the match count and the matching variant with the shortest label."""
    search_terms = checkpoint(
        searches.select("search_text")
        .distinct()
        .withColumn("needle", lower("search_text"))
    )
    shortest_label = F.min(struct(length("product"), "product_id", "product"))
    labels = catalog.groupBy(lower("product").alias("text")).agg(
        count("*").alias("variants"), shortest_label.alias("best")
    )
    matches = (
        join_on_substring(labels, search_terms)
        .groupBy("needle")
        .agg(F.sum("variants").alias("match_count"), F.min("best").alias("best"))
    )
    return lookup_join(search_terms, matches, ["needle"], "left").select(
        "search_text",
        coalesce_zero("match_count").alias("match_count"),
        "best.product_id",
        "best.product",
    )


def get_variant_snapshots(variant_records: DataFrame) -> DataFrame:
    """Deduplicate fetched records to one snapshot of name, category and list price per variant and `fetched_at`."""
    valid_records = variant_records.dropna(subset=["product_id", "name", "list_price"])
    snapshots = top_row_per_key(
        valid_records.select(
            "product_id", "fetched_at", "response_id", "position", *_TRACKED_COLUMNS
        ),
        ["product_id", "fetched_at"],
        ["response_id", "position"],
    )
    return snapshots.drop("response_id", "position")


def variant_history(variant_records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each variant's name, category and list price from its fetched records.

    A version is valid from the fetch in which it first appears until the fetch in which the next version does.
    """
    tracked_values = struct(*_TRACKED_COLUMNS)
    with_previous = with_running_values(
        get_variant_snapshots(variant_records),
        ["product_id"],
        ["fetched_at"],
        earlier={"seen_before": tracked_values},
    )
    changes = with_previous.where(
        ~tracked_values.eqNullSafe(col("seen_before"))
    ).select("product_id", *_TRACKED_COLUMNS, col("fetched_at").alias("valid_from"))
    versions = with_row_number(
        changes, "version_no", ["valid_from"], keys=["product_id"]
    )
    end_times = versions.select(
        "product_id",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["product_id", "version_no"], "left").select(
        "product_id",
        col("version_no").cast("int"),
        *_TRACKED_COLUMNS,
        "valid_from",
        "valid_to"
    )
