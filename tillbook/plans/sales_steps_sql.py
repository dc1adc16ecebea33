"""DuckDB SQL equivalents of the queries in `plans.sales_steps`."""

from tillbook.plans import extracts_sql, payments_sql, reports_sql, sales_sql
from tillbook.plans import sql_parts as sql

LATEST_SESSION = f"SELECT * EXCLUDE (position) FROM ({payments_sql.RECENT_SESSIONS}) WHERE position = 1"

UTC_TO_LOCAL = """
    SELECT *, start_at + INTERVAL 1 HOUR AS start_local, stop_at + INTERVAL 1 HOUR AS stop_local FROM pos_sessions"""

AGG_VARIANT_SALES = f"""
    SELECT product_id, label, category, {sql.qty_sum("qty")} AS qty, {sql.money_sum("price_total")} AS total_price,
        avg(unit_price)::DOUBLE AS unit_price
    FROM ({extracts_sql.SCAN_SALE_LINES}) GROUP BY product_id, label, category"""

FIRST_UOM_PER_CATEGORY = """
    SELECT category, uom FROM product_variants WHERE category IS NOT NULL
    QUALIFY product_id = min(product_id) OVER (PARTITION BY category)"""

JOIN_SALES_UOM = f"SELECT * FROM ({AGG_VARIANT_SALES}) JOIN ({FIRST_UOM_PER_CATEGORY}) USING (category)"

SHORT_LABEL = f"SELECT label, product FROM ({sales_sql.SHORT_LABELS})"

SPLIT_LABEL = (
    f"SELECT DISTINCT product, base_name, colour FROM ({sales_sql.SHORT_LABELS})"
)

SORT_BY_PRODUCT = (
    f"{sales_sql.SALES_BY_VARIANT} ORDER BY product, product_id, label, category"
)

RENAME_COLUMNS = f"""
    SELECT product AS "Product", qty_text AS "Qty", unit_price AS "Unit Price", total_price AS "Total Price"
    FROM ({SORT_BY_PRODUCT})"""

DISTINCT_CATEGORIES = (
    "SELECT DISTINCT category FROM pos_lines WHERE category IS NOT NULL"
)

JOIN_FOLDER_FILES = f"""
    SELECT parent.name AS folder, child.file_id, child.name, child.url
    FROM {sql.DRIVE_FILES} parent JOIN {sql.DRIVE_FILES} child ON child.parent_id = parent.file_id
    WHERE parent.is_folder AND NOT parent.trashed AND parent.name IN ({DISTINCT_CATEGORIES})"""

FILTER_PAYMENT_METHODS = f"{extracts_sql.SCAN_PAYMENTS} AND method IN ('Cash', 'Transfer', 'POS', 'Customer Account')"

AGG_PAYMENT_TOTALS = f"""
    SELECT {sql.TAKINGS_BY_METHOD}, {sql.ACCOUNT_SUM}, {sql.OTHER_SUM}, {sql.TAKINGS_TOTAL}
    FROM ({extracts_sql.SCAN_PAYMENTS})"""

FILTER_ACCOUNT_PAYMENTS = (
    f"{extracts_sql.SCAN_PAYMENTS} AND method = 'Customer Account'"
)

FILTER_KNOWN_CUSTOMERS = f"{extracts_sql.SCAN_ORDERS} AND customer_id IS NOT NULL"

JOIN_PAYMENTS_ORDERS = f"""
    SELECT p.*, customer_id, customer
    FROM ({extracts_sql.SCAN_PAYMENTS}) p JOIN ({FILTER_KNOWN_CUSTOMERS}) USING (order_id)"""

SPLIT_DEPOSIT = f"""
    SELECT payment_id, order_id, ts, amount, {sql.DEPOSIT_IN_OUT_COLUMNS}
    FROM {sql.PAYMENTS} WHERE method = 'Customer Account'"""

AGG_DEPOSIT_TOTALS = f"SELECT amount_in, amount_out FROM ({payments_sql.CUSTOMER_DEPOSITS}) WHERE is_total"

APPEND_TOTAL_ROW = f"""
    SELECT grouping(payment_id) = 1 AS is_total, payment_id,
        CASE WHEN grouping(payment_id) = 1 THEN 'TOTAL' ELSE max(o.customer) END AS customer,
        coalesce(sum(p.amount_in), nullif(grouping(payment_id), 0) - 1)::DECIMAL(28,2) AS amount_in,
        coalesce(sum(p.amount_out), nullif(grouping(payment_id), 0) - 1)::DECIMAL(28,2) AS amount_out
    FROM ({SPLIT_DEPOSIT}) p JOIN {sql.ORDERS} o USING (order_id)
    WHERE customer_id IS NOT NULL GROUP BY ROLLUP (payment_id)"""

NUMBER_TEXT = f"SELECT payment_id, amount, {sql.format_number('amount')} AS amount_text FROM {sql.PAYMENTS}"

ASSEMBLE_REPORT = f"""
    SELECT (section_no - 1)::INT AS section_no, title, row_no, col_no, heading, text, picture
    FROM ({reports_sql.SALES_REPORT}) printed WHERE printed.section_no > 1"""

SINK_REPORT = f"""
    SELECT strftime(day, '%b %y') AS month, strftime(day, '%d %b %y - %d %b %y') AS report,
        unnest([1, 2, 3, 4]) AS position, unnest(['Cash', 'Transfer', 'POS', 'TOTAL']) AS name,
        unnest([cash, transfer, pos, takings]) AS total
    FROM (SELECT (ts + INTERVAL 1 HOUR)::DATE AS day, {sql.TAKINGS_BY_METHOD}, {sql.TAKINGS_TOTAL}
          FROM {sql.PAYMENTS} GROUP BY day)"""
