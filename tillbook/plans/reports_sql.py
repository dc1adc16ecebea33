"""DuckDB SQL equivalents of the queries in `plans.reports`."""

from tillbook.plans import catalog_sql, payments_sql, pictures_sql, sales_sql, stock_sql
from tillbook.plans import sql_parts as sql


def _parse_local_bound(bound: str) -> str:
    hour, minute, second = (
        f"try_cast(split_part({bound}_time, ':', {part}) AS INT)" for part in (1, 2, 3)
    )
    return f"""CASE WHEN regexp_full_match({bound}_time, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
            AND {hour} <= 23 AND {minute} <= 59 AND {second} <= 59
        THEN {bound}_date + to_hours({hour}) + to_minutes({minute}) + to_seconds({second}) END"""


_LABELLED_REQUESTS = f"""(
    SELECT *, start_local - INTERVAL 1 HOUR AS start_utc, end_local - INTERVAL 1 HOUR AS end_utc,
        coalesce(strftime(start_local, '%d %b %y_%I-%M %p') || ' - ' || strftime(end_local, '%d %b %y_%I-%M %p'),
            strftime(filed_on, '%d %b %y')) AS period,
        strftime(filed_on, '%b %y') AS month,
        CASE kind WHEN 'sales' THEN dates WHEN 'movement' THEN product || ' Movement (' || dates || ')'
            WHEN 'inventory' THEN 'Inventory List' END AS report
    FROM (
        SELECT *, {_parse_local_bound("start")} AS start_local, {_parse_local_bound("end")} AS end_local,
            coalesce(start_date, end_date, (requested_at + INTERVAL 1 HOUR)::DATE) AS filed_on,
            strftime(start_date, '%d %b %y') || ' - ' || strftime(end_date, '%d %b %y') AS dates
        FROM report_requests))"""

REQUEST_PERIOD_LABELS = f"SELECT request_id, start_utc, end_utc, period, month, report FROM {_LABELLED_REQUESTS}"

VALIDATE_REPORT_REQUESTS = f"""
    SELECT request_id, CASE
        WHEN kind IS NULL OR kind NOT IN ('sales', 'inventory', 'movement') THEN 'unknown_kind'
        WHEN kind <> 'inventory' AND (start_utc IS NULL OR end_utc IS NULL) THEN 'bad_period'
        WHEN kind = 'inventory' AND (coalesce(list_count(categories), 0) = 0 OR (shop OR warehouse) IS NOT TRUE)
            THEN 'no_selection'
        WHEN kind = 'movement' AND coalesce(product, '') = '' THEN 'blank_product'
        WHEN kind = 'movement' AND product NOT IN (SELECT product FROM ({catalog_sql.VARIANT_CATALOG}))
            THEN 'unknown_product'
        ELSE 'ok' END AS status
    FROM {_LABELLED_REQUESTS}"""

_SALES_PERIODS = f"""(
    SELECT request_id, month, report, start_utc, end_utc FROM {_LABELLED_REQUESTS}
    WHERE kind = 'sales' AND start_utc IS NOT NULL AND end_utc IS NOT NULL)"""

REQUESTED_PAYMENT_TOTALS = f"""
    SELECT request_id, {sql.TAKINGS_BY_METHOD}, {sql.ACCOUNT_SUM}, {sql.TAKINGS_TOTAL}
    FROM {_SALES_PERIODS} LEFT JOIN {sql.PAYMENTS} ON ts BETWEEN start_utc AND end_utc GROUP BY request_id"""

REQUESTED_SALES_REPORTS = f"""
    WITH kept AS (
        SELECT * FROM {_SALES_PERIODS} QUALIFY request_id = max(request_id) OVER (PARTITION BY month, report))
    SELECT request_id, month, report, product_id, label, category, product, qty, qty_text, unit_price, total_price
    FROM {sales_sql.build_sales_subquery("kept")} JOIN kept USING (request_id)"""

INVENTORY_REPORT = stock_sql.build_inventory_sql(
    catalog_sql.VARIANT_CATALOG, sql.INTERNAL_STOCK
)

_REQUESTED_LINES = f"""(
    SELECT request_id, month, r.location, list_position(categories, c.category) AS position, c.*, quant_id,
        coalesce(quantity, 0)::DECIMAL(18,3) AS quantity
    FROM (SELECT request_id, month, categories, 'SP/Stock' AS location FROM {_LABELLED_REQUESTS}
          WHERE kind = 'inventory' AND shop
          UNION ALL
          SELECT request_id, month, categories, 'WH/Stock' FROM {_LABELLED_REQUESTS} WHERE kind = 'inventory' AND warehouse) r
    JOIN ({catalog_sql.VARIANT_CATALOG}) c ON list_contains(categories, c.category)
    LEFT JOIN {sql.INTERNAL_STOCK} s
        ON s.product_id = c.product_id AND s.location = r.location AND list_contains(categories, s.category)
    WHERE r.location = 'SP/Stock' OR quant_id IS NOT NULL)"""

_LATEST_LINES = f"""(
    SELECT * FROM {_REQUESTED_LINES} QUALIFY request_id = max(request_id) OVER (PARTITION BY month))"""

REQUESTED_INVENTORY_REPORTS = f"""
    SELECT request_id, month,
        (dense_rank() OVER (PARTITION BY request_id ORDER BY location, position))::INT AS section_no,
        {sql.SECTION_TITLE} AS title,
        row_number() OVER (PARTITION BY request_id, location, category ORDER BY product, product_id, quant_id)
            AS row_no,
        product_id, product, quant_id, quantity, qty_text
    FROM {sql.with_qty_text(_LATEST_LINES, "quantity")}"""

_REQUESTED_MOVES = f"""(
    SELECT request_id, month, report, l.*
    FROM {_LABELLED_REQUESTS} r JOIN ({VALIDATE_REPORT_REQUESTS}) USING (request_id)
    JOIN ({catalog_sql.VARIANT_CATALOG}) c USING (product)
    JOIN ({stock_sql.build_ledger_sql(sql.DONE_MOVES, sql.INTERNAL_STOCK)}) l ON l.product_id = c.product_id
        AND l.location = coalesce(r.location, 'SP/Stock') AND ts >= start_date AND ts < end_date
    WHERE kind = 'movement' AND status = 'ok')"""

MOVEMENT_REPORT = f"""
    SELECT request_id, month, report, row_number() OVER (PARTITION BY request_id ORDER BY ts, move_id) AS row_no,
        product_id, move_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS date_text, reference,
        CASE WHEN qty_in = 0 THEN '--' ELSE {sql.format_number("qty_in")} END AS in_text,
        CASE WHEN qty_out = 0 THEN '--' ELSE {sql.format_number("qty_out")} END AS out_text,
        {sql.format_number("balance")} AS balance_text
    FROM {_REQUESTED_MOVES} QUALIFY request_id = max(request_id) OVER (PARTITION BY month, report)"""

RUN_REPORT_QUEUE = f"""
    WITH judged AS (
        SELECT request_id, status, month, report, status = 'ok' AND (kind = 'sales'
            OR request_id IN (SELECT request_id FROM {_REQUESTED_LINES})
            OR request_id IN (SELECT request_id FROM {_REQUESTED_MOVES})) AS has_rows
        FROM {_LABELLED_REQUESTS} JOIN ({VALIDATE_REPORT_REQUESTS}) USING (request_id))
    SELECT request_id,
        CASE WHEN status <> 'ok' THEN 'rejected' WHEN NOT has_rows THEN 'empty'
             WHEN request_id < max(request_id) FILTER (has_rows) OVER (PARTITION BY month, report) THEN 'replaced'
             ELSE 'filed' END AS outcome,
        nullif(status, 'ok') AS reason,
        CASE WHEN status = 'ok' THEN month END AS month, CASE WHEN status = 'ok' THEN report END AS report
    FROM judged"""

FILED_REQUESTS = f"""(
    SELECT * FROM {_LABELLED_REQUESTS}
    WHERE request_id IN (SELECT request_id FROM ({RUN_REPORT_QUEUE}) WHERE outcome = 'filed'))"""

REPORTS_TO_REPRINT = f"""
    WITH kept AS (SELECT * FROM {FILED_REQUESTS} WHERE kind <> 'inventory'),
    covered AS (
        SELECT request_id, 'line' AS what, price_total AS money, synced_at
        FROM kept JOIN {sql.SALE_LINES} ON kind = 'sales' AND ts >= start_utc AND ts < end_utc
        WHERE category IN (SELECT category FROM product_variants)
        UNION ALL
        SELECT request_id, 'payment', if(method = 'Customer Account', 0, amount), synced_at
        FROM kept JOIN {sql.PAYMENTS} ON kind = 'sales' AND ts BETWEEN start_utc AND end_utc
        WHERE method IN ('Cash', 'Transfer', 'POS', 'Customer Account')
        UNION ALL
        SELECT request_id, 'move', 0, synced_at FROM ({MOVEMENT_REPORT}) JOIN {sql.DONE_MOVES} USING (move_id))
    SELECT kept.request_id, month, report, count(what) > 0 AS reprint,
        count(*) FILTER (what = 'line') AS late_lines, {sql.money_sum("money", "what = 'line'")} AS late_sales,
        count(*) FILTER (what = 'payment') AS late_payments,
        {sql.money_sum("money", "what = 'payment'")} AS late_takings,
        count(*) FILTER (what = 'move') AS late_moves, max(synced_at) AS complete_at
    FROM kept LEFT JOIN covered ON covered.request_id = kept.request_id AND synced_at > requested_at
    GROUP BY ALL"""

_IS_ACCOUNT_PAYMENT = "method = 'Customer Account'"

EXPLAIN_TAKINGS = f"""
    WITH kept AS (
        SELECT * FROM {_SALES_PERIODS} QUALIFY request_id = max(request_id) OVER (PARTITION BY month, report)),
    sold AS (
        SELECT request_id, order_id, price_total,
            (category IN (SELECT category FROM product_variants)) IS TRUE AS is_reported
        FROM kept JOIN {sql.SALE_LINES} ON ts >= start_utc AND ts < end_utc),
    paid AS (
        SELECT request_id, method, amount,
            EXISTS (SELECT 1 FROM sold WHERE request_id = kept.request_id AND order_id = p.order_id) AS is_matched
        FROM kept JOIN {sql.PAYMENTS} p ON ts BETWEEN start_utc AND end_utc)
    SELECT request_id, month, report,
        {sql.money_sum("price_total", "is_reported")} AS reported,
        {sql.money_sum("price_total", "NOT is_reported")} AS unreported,
        {sql.money_sum("coalesce(price_total, -amount)", "is_matched IS NOT FALSE")} AS unpaid,
        {sql.money_sum("amount", "NOT is_matched")} AS other_orders,
        {sql.money_sum("-amount", f"{_IS_ACCOUNT_PAYMENT} AND amount < 0")} AS account_in,
        {sql.money_sum("amount", f"{_IS_ACCOUNT_PAYMENT} AND amount > 0")} AS account_out,
        {sql.OTHER_SUM}_methods, {sql.TAKINGS_TOTAL}
    FROM kept LEFT JOIN (FROM sold UNION ALL BY NAME FROM paid) USING (request_id) GROUP BY request_id, month, report"""

SALES_REPORT = f"""
    WITH printed AS (
        SELECT 1 AS section_no, row_number() OVER (ORDER BY product, product_id, label, category) AS row_no,
            ['Product', 'Qty', 'Unit Price', 'Total Price', 'Image'] AS headings,
            [product, qty_text, {sql.format_number("price_sum", over="priced_lines")},
                {sql.format_number("total_price")}, link] AS texts, path
        FROM {sales_sql.build_season_sales_subquery()} JOIN ({pictures_sql.RESOLVE_PICTURE_LINKS}) USING (label, category)
        UNION ALL
        SELECT 2, row_number() OVER (ORDER BY payment_id NULLS LAST), ['Customer', 'In', 'Out'],
            [coalesce(customer, ''), {sql.format_number("amount_in")}, {sql.format_number("amount_out")}], NULL
        FROM ({payments_sql.CUSTOMER_DEPOSITS})
        UNION ALL
        SELECT 3, position, ['Name', 'Total'], [name, {sql.format_number("total")}], NULL
        FROM ({payments_sql.PAYMENT_SUMMARY})),
    cells AS (
        SELECT section_no, row_no, unnest(range(1, len(texts) + 1))::INT AS col_no, unnest(headings) AS heading,
            unnest(texts) AS text, path
        FROM printed
        UNION ALL SELECT unnest([1, 2, 3]), 0, 0, NULL, NULL, NULL)
    SELECT 'Mar 24' AS month, '01 Mar 24 - 30 Nov 24' AS report, '01 Mar 24_09-00 AM - 30 Nov 24_06-00 PM' AS period,
        section_no, ['Products', 'Customer Deposits', 'Payments'][section_no] AS title, row_no, col_no, heading, text,
        CASE WHEN heading = 'Image' THEN path END AS picture
    FROM cells"""
