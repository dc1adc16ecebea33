"""DuckDB SQL equivalents of the queries in `plans.stock_steps`."""

from tillbook.plans import catalog_sql, reports_sql, stock_sql
from tillbook.plans import sql_parts as sql

_FABRIC_CATEGORIES = "['LACE', 'ANKARA', 'SEGO', 'ASO OKE', '3D NET-LACE']"
_ENTRIES = stock_sql.build_entries_sql(sql.DONE_MOVES)
_IN_SHOP_OR_WAREHOUSE = "location IN ('SP/Stock', 'WH/Stock')"

FIRST_ATTRIBUTE_ID = "SELECT product_id, value_ids[1] AS value_id FROM product_variants"

SEMI_ATTRIBUTE_VALUES = "SELECT * FROM attribute_values WHERE value_id IN (SELECT value_ids[1] FROM product_variants)"

JOIN_VARIANT_ATTRIBUTES = """
    SELECT product_id, name, display_name FROM product_variants LEFT JOIN attribute_values ON value_id = value_ids[1]"""

VARIANT_LABEL = f"""
    SELECT product_id, name, display_name, product
    FROM ({JOIN_VARIANT_ATTRIBUTES}) JOIN ({catalog_sql.VARIANT_CATALOG}) USING (product_id)"""

VALIDATE_PRODUCTS = f"""
    SELECT request_id, product, CASE WHEN coalesce(product, '') = '' THEN 'blank'
        WHEN product IN (SELECT product FROM ({catalog_sql.VARIANT_CATALOG})) THEN 'found'
        ELSE 'unknown' END AS product_status
    FROM report_requests WHERE kind = 'movement'"""

FILTER_CATEGORIES = f"SELECT * FROM {sql.INTERNAL_STOCK} WHERE list_contains({_FABRIC_CATEGORIES}, category)"

FILTER_LOCATION = f"SELECT * FROM {sql.INTERNAL_STOCK} WHERE {_IN_SHOP_OR_WAREHOUSE}"

UNION_LOCATIONS = f"""
    SELECT location, category, product_id, product, quant_id, quantity FROM ({reports_sql.INVENTORY_REPORT})"""

JOIN_SHOP_STOCK = f"{UNION_LOCATIONS} WHERE location = 'SP/Stock'"

JOIN_WAREHOUSE_STOCK = f"{UNION_LOCATIONS} WHERE location = 'WH/Stock'"

_FABRIC_CATALOG = f"SELECT * FROM ({catalog_sql.VARIANT_CATALOG}) WHERE list_contains({_FABRIC_CATEGORIES}, category)"

INVENTORY_SECTIONS = f"""
    SELECT * REPLACE ((dense_rank() OVER (ORDER BY location, list_position({_FABRIC_CATEGORIES}, category)))::INT AS section_no)
    FROM ({stock_sql.build_inventory_sql(_FABRIC_CATALOG, f"({FILTER_CATEGORIES})")})"""

_STOCK_BY_LABEL = f"""(
    SELECT c.product_id, location, quant_id, quantity
    FROM {sql.INTERNAL_STOCK} JOIN ({catalog_sql.VARIANT_CATALOG}) c ON label = product)"""

INVENTORY_LIST_BY_LABEL = stock_sql.build_inventory_sql(
    catalog_sql.VARIANT_CATALOG, _STOCK_BY_LABEL
)

SECTION_TITLE = f"""
    SELECT DISTINCT category, place, {sql.SECTION_TITLE} AS title
    FROM (SELECT category, unnest(['SP/Stock', 'WH/Stock']) AS location, unnest(['Shop', 'Warehouse']) AS place
          FROM product_variants WHERE category IS NOT NULL)"""

SPLIT_PACKS = f"SELECT quant_id, packs, rest FROM ({stock_sql.PACK_TEXT_LONG}) WHERE packs IS NOT NULL"

FILTER_MOVES_TOUCHING = f"""
    SELECT move_id, product_id, src, dst, qty, location, qty_in, qty_out
    FROM {_ENTRIES} WHERE {_IN_SHOP_OR_WAREHOUSE}"""

SPLIT_MOVE = f"SELECT move_id, location, qty_in, qty_out FROM {_ENTRIES}"

ZERO_PLACEHOLDER = f"""
    SELECT *, CASE WHEN qty_in = 0 THEN '--' ELSE {sql.format_number("qty_in")} END AS in_text,
        CASE WHEN qty_out = 0 THEN '--' ELSE {sql.format_number("qty_out")} END AS out_text
    FROM ({SPLIT_MOVE})"""

ANCHOR_QUANTITY = stock_sql.build_anchors_sql(sql.INTERNAL_STOCK)

JOIN_MOVES_ANCHOR = f"""
    SELECT move_id, product_id, location, coalesce(quantity, 0)::DECIMAL(18,3) AS anchor
    FROM ({FILTER_MOVES_TOUCHING}) LEFT JOIN ({ANCHOR_QUANTITY}) USING (product_id, location)"""

REVERSE_RUNNING_BALANCE = f"""
    SELECT * FROM ({stock_sql.build_ledger_sql(sql.DONE_MOVES, sql.INTERNAL_STOCK)}) WHERE {_IN_SHOP_OR_WAREHOUSE}"""

_LEDGER_BY_LABEL = stock_sql.build_ledger_sql(
    f"(SELECT * REPLACE (label AS product_id) FROM {sql.DONE_MOVES})",
    f"(SELECT * REPLACE (label AS product_id, {{'product': product_id, 'package': package_id}} AS package_id)"
    f" FROM {sql.INTERNAL_STOCK})",
)

STOCK_LEDGER_BY_LABEL = f"""
    SELECT l.* REPLACE (m.product_id AS product_id)
    FROM ({_LEDGER_BY_LABEL}) l JOIN {sql.DONE_MOVES} m USING (move_id) WHERE {_IN_SHOP_OR_WAREHOUSE}"""
