"""Match pictures to products by file name, which is the only link between them.

Names, folders and categories are compared case-insensitively, as they are on the shop's computers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    posexplode,
    struct,
    substring_index,
    when,
)

from tillbook.functions import paths
from tillbook.functions.labels import base_name
from tillbook.functions.numbers import coalesce_zero
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import stack
from tillbook.operators.text_matching import find_single_edit_pairs, join_on_prefix
from tillbook.retail.catalog import get_distinct_categories
from tillbook.retail.drive import build_link_index
from tillbook.retail.sales import with_short_label
from tillbook.workspace import checkpoint

NO_IMAGE = "no image"
_PRODUCT_COLUMNS = ["label", "category", "product", "base_name"]


def build_manifest(files: DataFrame) -> DataFrame:
    """Return each picture's path, path components and local file URL."""
    path = col("path")
    file_name = paths.file_name(path)
    return files.select(
        path,
        paths.folder(path).alias("folder"),
        file_name.alias("file_name"),
        paths.stem(file_name).alias("stem"),
        paths.extension(file_name).alias("extension"),
        paths.to_file_url(path).alias("link"),
    )


def get_products_from_formatted_sales(formatted_sales: DataFrame) -> DataFrame:
    """Variant of `get_products_from_sales` for stored sales that already have the short label in `product`."""
    return (
        formatted_sales.withColumn("base_name", base_name(col("product")))
        .select(*_PRODUCT_COLUMNS)
        .distinct()
    )


def get_products_from_sales(sales: DataFrame) -> DataFrame:
    """Return the distinct labels and categories in `sales`, with the names used to match their pictures.

    The result is checkpointed because the functions below each read it several times.
    """
    return checkpoint(
        with_short_label(sales.select("label", "category").distinct()).select(
            *_PRODUCT_COLUMNS
        )
    )


def _lowercase_file_name() -> Column:
    return lower(paths.file_name(col("path")))


def _match_files_by_prefix(
    files: DataFrame, products: DataFrame, *name_cols: str
) -> DataFrame:
    """Return one row per file `path` and file name `prefix` that matches a value in the products' `name_cols`."""
    prefixes = products.select(explode(array(*map(lower, name_cols))).alias("prefix"))
    return join_on_prefix(files.select("path"), _lowercase_file_name(), prefixes)


def match_pictures(products: DataFrame, files: DataFrame) -> DataFrame:
    """Select the best picture `path` for each product that has a category.

    Matches are ranked by `tier`, then by path. The tiers are: the file name starts with the short label (1) or
    base name (2) in the category's folder, or with the short label (3) or base name (4) in any folder.
    """
    global_scope = lit("")

    def folder_scope(folder: Column) -> Column:
        return concat(lower(folder), lit("/"))

    candidate_files = (
        _match_files_by_prefix(files, products, "product", "base_name")
        .withColumn(
            "scope",
            explode(array(folder_scope(paths.folder(col("path"))), global_scope)),
        )
        .groupBy("scope", "prefix")
        .agg(F.min("path").alias("path"))
    )
    tier_keys = [
        struct(scope.alias("scope"), lower(name_col).alias("prefix"))
        for scope in (folder_scope(col("category")), global_scope)
        for name_col in ("product", "base_name")
    ]
    product_keys = (
        products.where(col("category").isNotNull())
        .select(*_PRODUCT_COLUMNS, posexplode(array(*tier_keys)).alias("index", "wish"))
        .select(*_PRODUCT_COLUMNS, (col("index") + 1).alias("tier"), "wish.*")
    )
    best_match = F.min(when(col("path").isNotNull(), struct("tier", "path")))
    matches = lookup_join(product_keys, candidate_files, ["scope", "prefix"], "left")
    return (
        matches.groupBy(*_PRODUCT_COLUMNS)
        .agg(best_match.alias("best"))
        .select(*_PRODUCT_COLUMNS, "best.*")
    )


def picture_links(
    products: DataFrame, files: DataFrame, drive: DataFrame | None = None
) -> DataFrame:
    """Return each product's picture path, the `link` to show in reports and that link's `source`.

    A product without a local picture gets no link. Otherwise a cloud copy matching its short label
    (`variant`) or base name (`base`) takes precedence over the `local` file.
    """
    matches = match_pictures(products, files)
    links_by_source = {}
    if drive is not None:
        link_index = build_link_index(drive, get_distinct_categories(products)).select(
            "folder", "stem", "url"
        )
        for source, name_col in (("variant", "product"), ("base", "base_name")):
            matches = lookup_join(
                matches,
                link_index.toDF("category", name_col, f"{source}_url"),
                ["category", name_col],
                "left",
            )
            links_by_source[source] = col(f"{source}_url")
    links_by_source["local"] = paths.to_file_url(col("path"))

    def build_link_struct(source: str, link: Column) -> Column:
        return struct(lit(source).alias("source"), link.alias("link"))

    selected_link = when(col("path").isNull(), build_link_struct("none", lit(NO_IMAGE)))
    for source, link in links_by_source.items():
        selected_link = selected_link.when(
            link.isNotNull(), build_link_struct(source, link)
        )
    return matches.withColumn("chosen", selected_link).select(
        "label", "category", "path", "chosen.*"
    )


def plan_moves(products: DataFrame, files: DataFrame) -> DataFrame:
    """Plan target paths for misfiled pictures without moving any files.

    If a product has pictures only outside its category's folder, that folder is a target for every file prefixed with
    its base name. Each file gets its lowest target path, and is `blocked` if that path exists or another move targets it.
    """
    prefix_categories = checkpoint(
        match_pictures(products, files)
        .where(col("tier") > 2)
        .select(lower("base_name").alias("prefix"), "category")
        .distinct()
    )
    matched_files = lookup_join(
        join_on_prefix(files.select("path"), _lowercase_file_name(), prefix_categories),
        prefix_categories,
        ["prefix"],
    )
    target_path = concat_ws("/", "category", paths.file_name(col("path")))
    plan = checkpoint(
        matched_files.select("path", target_path.alias("target"))
        .distinct()
        .groupBy("path")
        .agg(F.min("target").alias("target_path"), count("*").alias("target_count"))
        .withColumn("place", lower("target_path"))
    )
    all_paths = stack(plan.select("place"), files.select(lower("path").alias("place")))
    collisions = (
        all_paths.groupBy("place")
        .agg((count("*") > 1).alias("blocked"))
        .where("blocked")
    )
    return (
        lookup_join(plan, collisions, ["place"], "left")
        .drop("place")
        .fillna({"blocked": False})
    )


def find_unused_pictures(products: DataFrame, files: DataFrame) -> DataFrame:
    """Return files whose name does not start with any product's short label or base name."""
    matched_files = _match_files_by_prefix(files, products, "product", "base_name")
    return files.join(matched_files, "path", "left_anti").select("path", "size_bytes")


def find_fuzzy_matches(products: DataFrame, files: DataFrame) -> DataFrame:
    """For each base name without a picture, find unused files whose first word is at edit distance 1 from it."""
    unmatched_names = checkpoint(
        match_pictures(products, files)
        .where(col("path").isNull() & (col("base_name") != ""))
        .select(lower("base_name").alias("base_name"))
        .distinct()
    )
    first_word = substring_index(
        substring_index(_lowercase_file_name(), " ", 1), ".", 1
    )
    files_by_word = checkpoint(
        find_unused_pictures(products, files)
        .groupBy(first_word.alias("word"))
        .agg(count("*").alias("files"), F.min("path").alias("path"))
    )
    fuzzy_matches = (
        lookup_join(
            find_single_edit_pairs(unmatched_names, "base_name", files_by_word, "word"),
            files_by_word,
            ["word"],
        )
        .groupBy("base_name")
        .agg(F.sum("files").alias("near_count"), F.min("path").alias("path"))
    )
    return unmatched_names.join(fuzzy_matches, "base_name", "left").withColumn(
        "near_count", coalesce_zero("near_count")
    )
