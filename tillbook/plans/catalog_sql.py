"""DuckDB SQL reference queries for `plans.catalog`."""


def build_catalog_query(variants_table: str, values_table: str) -> str:
    """Build the catalog query for the given variant and attribute value tables."""
    return f"""
        SELECT product_id,
            replace(name || ' (' || replace(coalesce(display_name, ''), 'COLOUR: ', '') || ')', ' ()', '')
                AS product,
            category, uom
        FROM {variants_table} v LEFT JOIN {values_table} a ON a.value_id = v.value_ids[1]"""


VARIANT_CATALOG = build_catalog_query("product_variants", "attribute_values")

SEARCH_PRODUCTS = f"""
    SELECT search_text, product_id, product
    FROM (VALUES ('lace'), ('(RED'), ('100%'), ('_b'), ('É'), ('')) typed(search_text)
    JOIN ({VARIANT_CATALOG}) ON contains(lower(product), lower(search_text))"""

INDEXED_PRODUCT_SEARCH = SEARCH_PRODUCTS

SEARCH_UNKNOWN_PRODUCTS = f"""
    WITH labels AS ({VARIANT_CATALOG}),
    typed AS (
        SELECT DISTINCT product AS search_text FROM report_requests
        WHERE kind = 'movement' AND product <> '' AND product NOT IN (SELECT product FROM labels))
    SELECT search_text, count(product_id) OVER (PARTITION BY search_text) AS match_count, product_id, product
    FROM typed LEFT JOIN labels ON contains(lower(product), lower(search_text))
    QUALIFY row_number() OVER (PARTITION BY search_text ORDER BY length(product), product_id) = 1"""

ATTRIBUTE_VALUES_IN_USE = """
    SELECT v.value_ids[1] AS value_id, count(*) AS variant_count, a.value_id IS NOT NULL AS found, display_name
    FROM product_variants v LEFT JOIN attribute_values a ON a.value_id = v.value_ids[1]
    WHERE v.value_ids[1] IS NOT NULL
    GROUP BY v.value_ids[1], a.value_id, display_name"""

CATEGORY_UNIT_AUDIT = """
    SELECT category, assumed AS uom, count(*) AS variant_count, count(DISTINCT v.uom) AS unit_count,
        count(*) FILTER (v.uom <> assumed) AS other_unit_variants
    FROM (SELECT *, first_value(uom) OVER (PARTITION BY category ORDER BY product_id) AS assumed
          FROM product_variants WHERE category IS NOT NULL) v
    GROUP BY category, assumed"""
