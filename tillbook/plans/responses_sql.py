"""DuckDB SQL equivalents of the queries in `plans.responses`."""

from tillbook.plans import catalog_sql, payments_sql, stock_sql
from tillbook.plans import sql_parts as sql

_TRIAGED_RESPONSES = r"""(
    SELECT *, CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_exists(doc, '$.error') THEN 'error'
        WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' THEN 'no_records' ELSE 'ok' END AS status
    FROM (
        SELECT *, CASE WHEN method = 'search_read' THEN json_extract(doc, '$.result.records')
            ELSE json_extract(doc, '$.result') END AS listed
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM erp_responses)))"""


def build_records_subquery(condition: str) -> str:
    """Build a subquery that explodes valid responses matching `condition` into `rec` and `position` rows."""
    return f"""(
        SELECT response_id, fetched_at, model, unnest(range(1, len(items) + 1))::INT AS position,
            unnest(items) AS rec
        FROM (SELECT *, json_extract(listed, '$[*]') AS items FROM {_TRIAGED_RESPONSES}
              WHERE status = 'ok' AND {condition}))"""


def _latest(model: str, columns: str) -> str:
    return f"""
        SELECT {columns} FROM {build_records_subquery(f"model = '{model}'")} WHERE {integer("id")} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {integer("id")} ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1"""


def _extract_typed_value(path: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(rec, '$.{path}') IN ({json_types})
        THEN try_cast(json_extract_string(rec, '$.{path}') AS {sql_type}) END"""


def integer(path: str) -> str:
    """Build an expression that extracts the integer at a JSON path of `rec`."""
    return _extract_typed_value(path, "'BIGINT', 'UBIGINT'", "BIGINT")


def text(path: str) -> str:
    return _extract_typed_value(path, "'VARCHAR'", "VARCHAR")


def number(path: str, sql_type: str) -> str:
    return _extract_typed_value(path, "'BIGINT', 'UBIGINT', 'DOUBLE'", sql_type)


def relation_name(path: str) -> str:
    """Build an expression that extracts the name from the `[id, name]` relation at a JSON path of `rec`."""
    return f"""CASE WHEN json_array_length(rec, '$.{path}') = 1 THEN ({integer(path + "[0]")})::VARCHAR
        ELSE {text(path + "[1]")} END"""


def time(path: str, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    parsed = f"try_strptime({text(path)}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {text(path)} THEN {parsed} END"


def integers(path: str) -> str:
    return rf"""CASE WHEN regexp_full_match(json_extract(rec, '$.{path}')::VARCHAR, '\[(-?\d+,?)*\]')
        THEN json_extract(rec, '$.{path}')::BIGINT[] END"""


TRIAGE_RESPONSES = f"""
    SELECT response_id, model, status, CASE WHEN status = 'ok' THEN json_array_length(listed)::INT END AS record_count,
        CASE WHEN status = 'error' AND json_type(doc, '$.error.message') = 'VARCHAR'
            THEN json_extract_string(doc, '$.error.message') END AS error_message
    FROM {_TRIAGED_RESPONSES}"""

FETCH_OUTAGES = f"""
    WITH placed AS (
        SELECT *, lag(fetched_at) OVER own AS before, lead(fetched_at) OVER own AS after,
            row_number() OVER own AS place
        FROM ({TRIAGE_RESPONSES}) JOIN (SELECT response_id, fetched_at FROM erp_responses) USING (response_id)
        WINDOW own AS (PARTITION BY model ORDER BY fetched_at, response_id)),
    failed AS (
        SELECT *, place - row_number() OVER (PARTITION BY model ORDER BY place) AS run FROM placed WHERE status <> 'ok')
    SELECT model, first(response_id ORDER BY place) AS first_response_id, first(before ORDER BY place) AS last_ok_at,
        min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at,
        last(after ORDER BY place) AS recovered_at, count(*) AS failures,
        count(*) FILTER (status = 'empty') AS empty_count, count(*) FILTER (status = 'malformed') AS malformed_count,
        count(*) FILTER (status = 'error') AS error_count, count(*) FILTER (status = 'no_records') AS no_records_count,
        last(error_message ORDER BY place) FILTER (error_message IS NOT NULL) AS last_message
    FROM failed GROUP BY model, run"""

RECORDS_TO_REFETCH = f"""
    WITH expected AS (
        SELECT *, row_number() OVER (PARTITION BY model ORDER BY id) AS place
        FROM (
            SELECT 'pos.order' AS model, order_id AS id, ts FROM pos_orders
            UNION SELECT 'pos.payment', payment_id, ts FROM pos_payments
            UNION SELECT 'stock.move.line', move_id, ts FROM stock_moves WHERE state = 'done')
        WHERE ts >= '2024-12-11' AND ts < '2025-01-01'),
    lost AS (
        SELECT *, place - row_number() OVER (PARTITION BY model ORDER BY id) AS run
        FROM expected ANTI JOIN (SELECT model, {integer("id")} AS id FROM {build_records_subquery("true")}) USING (model, id))
    SELECT model, min(id) AS first_id, max(id) AS last_id, count(*) AS missing, min(ts) AS first_ts, max(ts) AS last_ts
    FROM lost GROUP BY model, run"""

CHECK_RESPONSE_FIELDS = f"""
    SELECT response_id, position, field, model
    FROM {build_records_subquery("true")} JOIN (
        SELECT model, unnest(fields) AS field FROM (VALUES
            ('pos.order', ['id', 'partner_id', 'amount_total']),
            ('pos.payment', ['payment_method_id', 'pos_order_id', 'amount']),
            ('product.product', ['name', 'categ_id', 'uom_id', 'product_template_variant_value_ids']),
            ('stock.quant', ['product_id', 'product_categ_id', 'location_id', 'product_uom_id', 'quantity']),
            ('stock.move.line', ['date', 'reference', 'product_id', 'location_id', 'location_dest_id', 'qty_done']),
            ('report.pos.order', ['product_id', 'product_categ_id', 'product_qty', 'average_price', 'price_total'])
        ) needed(model, fields)) USING (model)
    WHERE list_contains(json_keys(rec), field) IS NOT TRUE"""

INGEST_ORDERS = _latest(
    "pos.order",
    f"""{integer("id")} AS order_id, {time("date_order")} AS ts, {integer("session_id[0]")} AS session_id,
    {integer("partner_id[0]")} AS customer_id, {relation_name("partner_id")} AS customer,
    {number("amount_total", "DECIMAL(18,2)")} AS amount_total, {text("state")} AS state""",
)

INGEST_PAYMENTS = _latest(
    "pos.payment",
    f"""{integer("id")} AS payment_id, {time("payment_date")} AS ts,
    {relation_name("payment_method_id")} AS method, {integer("pos_order_id[0]")} AS order_id,
    {number("amount", "DECIMAL(18,2)")} AS amount""",
)

INGEST_MOVES = _latest(
    "stock.move.line",
    f"""{integer("id")} AS move_id, {time("date")} AS ts, {text("reference")} AS reference,
    {integer("product_id[0]")} AS product_id, {relation_name("product_id")} AS label,
    {relation_name("location_id")} AS src, {relation_name("location_dest_id")} AS dst,
    {number("qty_done", "DECIMAL(18,3)")} AS qty, {text("state")} AS state""",
)


def build_latest_quants_query() -> str:
    """Build a query for the latest record of each stock quant, with its source response ID and fetch time."""
    return _latest(
        "stock.quant",
        f"""{integer("id")} AS quant_id, {integer("product_id[0]")} AS product_id,
        {relation_name("product_id")} AS label, {relation_name("product_categ_id")} AS category,
        {relation_name("location_id")} AS location, 'internal' AS usage, {relation_name("product_uom_id")} AS uom,
        {number("quantity", "DECIMAL(18,3)")} AS quantity,
        ({time("inventory_date", "%Y-%m-%d")})::DATE AS inventory_date,
        {integer("package_id[0]")} AS package_id, {integer("lot_id[0]")} AS lot_id,
        {integer("owner_id[0]")} AS owner_id, response_id, fetched_at""",
    )


INGEST_QUANTS = (
    f"SELECT * EXCLUDE (response_id, fetched_at) FROM ({build_latest_quants_query()})"
)

_VARIANT_COLUMNS = f"""
    {integer("id")} AS product_id, {integer("product_tmpl_id[0]")} AS template_id, {text("name")} AS name,
    {integers("product_template_variant_value_ids")} AS value_ids, {relation_name("categ_id")} AS category,
    {relation_name("uom_id")} AS uom, {number("lst_price", "DECIMAL(18,2)")} AS list_price,
    {_extract_typed_value("active", "'BOOLEAN'", "BOOLEAN")} AS active"""

INGEST_VARIANTS = _latest("product.product", _VARIANT_COLUMNS)

INGEST_ATTRIBUTE_VALUES = _latest(
    "product.template.attribute.value",
    f"{integer('id')} AS value_id, {text('display_name')} AS display_name",
)

INGEST_GROUPED_SALES = f"""
    SELECT response_id, position, {integer("product_id[0]")} AS product_id, {relation_name("product_id")} AS label,
        {relation_name("product_categ_id")} AS category, {number("product_qty", "DECIMAL(18,3)")} AS qty,
        {number("average_price", "DOUBLE")} AS unit_price, {number("price_total", "DECIMAL(18,2)")} AS total_price
    FROM {build_records_subquery("model = 'report.pos.order'")}"""


def build_latest_categories_query() -> str:
    """Build a query for the latest record of each category."""
    return _latest(
        "product.category",
        f"{integer('id')} AS category_id, {text('display_name')} AS category",
    )


CATEGORY_PICK_LIST = f"""
    SELECT *, (SELECT count(*) FROM product_variants v WHERE v.category = c.category) AS variant_count
    FROM ({build_latest_categories_query()}) c WHERE category IS NOT NULL"""

_TEMPLATES = _latest(
    "product.template",
    f"""{integer("id")} AS template_id, {text("name")} AS name, {text("type")} AS product_type,
    {integer("product_variant_count")} AS variant_count, {integers("product_variant_ids")} AS variant_ids""",
)

STOCKABLE_TEMPLATES = (
    f"SELECT * FROM ({_TEMPLATES}) WHERE product_type IN ('consu', 'product')"
)

VARIANT_HISTORY = f"""
    WITH sightings AS (
        SELECT * FROM (SELECT fetched_at, response_id, position, {_VARIANT_COLUMNS}
                       FROM {build_records_subquery("model = 'product.product'")})
        WHERE product_id IS NOT NULL AND name IS NOT NULL AND list_price IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at ORDER BY response_id DESC, position DESC) = 1),
    changes AS (
        SELECT * FROM sightings WINDOW history AS (PARTITION BY product_id ORDER BY fetched_at)
        QUALIFY name IS DISTINCT FROM lag(name) OVER history OR category IS DISTINCT FROM lag(category) OVER history
            OR list_price IS DISTINCT FROM lag(list_price) OVER history)
    SELECT product_id, (row_number() OVER history)::INT AS version_no, name, category, list_price,
        fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
    FROM changes WINDOW history AS (PARTITION BY product_id ORDER BY fetched_at)"""

UPSERT_ORDERS = f"""
    WITH kept AS (SELECT order_id, ts, session_id, customer_id, customer, amount_total, state FROM {sql.ORDERS}),
    incoming AS (
        SELECT * FROM ({INGEST_ORDERS})
        WHERE ts IS NOT NULL AND session_id IS NOT NULL AND amount_total IS NOT NULL AND state IS NOT NULL),
    changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM kept)
    SELECT *, CASE WHEN order_id IN (SELECT order_id FROM kept) THEN 'updated' ELSE 'inserted' END AS action
    FROM changed
    UNION ALL SELECT *, 'unchanged' FROM kept WHERE order_id NOT IN (SELECT order_id FROM changed)"""

_GROUPED_SALES = f"""(
    SELECT *, {sql.short_label("label")} AS product FROM ({INGEST_GROUPED_SALES})
    JOIN (SELECT category, arg_min(uom, product_id) AS uom FROM ({INGEST_VARIANTS}) WHERE uom IS NOT NULL GROUP BY 1)
        USING (category)
    WHERE label IS NOT NULL AND qty IS NOT NULL)"""

SALES_FROM_RESPONSES = f"""
    SELECT response_id, row_number() OVER (PARTITION BY response_id ORDER BY product, position) AS row_no,
        position, product_id, product, category, uom, qty_text, unit_price, total_price
    FROM {sql.with_qty_text(_GROUPED_SALES, "qty")}"""

PAYMENTS_FROM_RESPONSES = f"""
    WITH paid AS (SELECT * FROM ({INGEST_PAYMENTS}) WHERE amount IS NOT NULL),
    posted AS (
        SELECT customer, payment_id, {sql.DEPOSIT_IN_OUT_COLUMNS} FROM paid JOIN ({INGEST_ORDERS}) USING (order_id)
        WHERE method = 'Customer Account' AND customer_id IS NOT NULL)
    SELECT 'deposit' AS section, customer AS name, payment_id, amount_in, amount_out, NULL AS total FROM posted
    UNION ALL
    SELECT 'deposit_total', 'TOTAL', NULL, {sql.money_sum("amount_in")}, {sql.money_sum("amount_out")}, NULL
    FROM posted
    UNION ALL SELECT 'takings', name, NULL, NULL, NULL, total FROM ({payments_sql.build_payment_summary_query("paid")})"""

_STOCK_WITH_QUANTITY = f"(SELECT * FROM ({INGEST_QUANTS}) WHERE quantity IS NOT NULL)"

INVENTORY_FROM_RESPONSES = stock_sql.build_inventory_sql(
    catalog_sql.build_catalog_query(
        f"(SELECT * FROM ({INGEST_VARIANTS}) WHERE name IS NOT NULL AND uom IS NOT NULL)",
        f"({INGEST_ATTRIBUTE_VALUES})",
    ),
    _STOCK_WITH_QUANTITY,
)

_COMPLETE_MOVES = f"""(
    SELECT * FROM ({INGEST_MOVES}) WHERE state = 'done' AND ts IS NOT NULL AND product_id IS NOT NULL
        AND src IS NOT NULL AND dst IS NOT NULL AND qty IS NOT NULL)"""

LEDGER_FROM_RESPONSES = f"""
    SELECT * FROM ({stock_sql.build_ledger_sql(_COMPLETE_MOVES, _STOCK_WITH_QUANTITY)})
    WHERE location IN ('SP/Stock', 'WH/Stock')"""
