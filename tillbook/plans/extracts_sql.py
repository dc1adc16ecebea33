"""DuckDB SQL reference queries for `plans.extracts`."""

from tillbook.plans import responses_sql
from tillbook.plans import sql_parts as sql


def _build_fetched_records_query(condition: str) -> str:
    number_expr = responses_sql.number("value", "DOUBLE")
    related_name_expr = responses_sql.text("value[1]")
    return f"""
        SELECT response_id, position, model, record_id, field, {responses_sql.text("value")} AS text_value,
            CASE WHEN isfinite({number_expr}) THEN {number_expr} END AS number_value,
            CASE WHEN json_type(rec, '$.value') = 'BOOLEAN' THEN (rec ->> 'value')::BOOLEAN END AS flag_value,
            {responses_sql.integers("value")} AS id_values,
            CASE WHEN {related_name_expr} IS NOT NULL THEN {responses_sql.integer("value[0]")} END AS related_id,
            {related_name_expr} AS related_name
        FROM (
            SELECT * REPLACE (json_object('value', rec -> ('/' || field)) AS rec)
            FROM (
                SELECT *, {responses_sql.integer("id")} AS record_id,
                    unnest(CASE WHEN len(json_keys(rec)) > 0 THEN json_keys(rec) ELSE [NULL] END) AS field
                FROM {responses_sql.build_records_subquery(condition)}))"""


INGEST_RECORDS = _build_fetched_records_query("method = 'search_read'")

INGEST_RESULT_ARRAY = _build_fetched_records_query("method <> 'search_read'")

INGEST_ERRORS = f"""
    SELECT response_id, model, status, error_message FROM ({responses_sql.TRIAGE_RESPONSES}) WHERE status <> 'ok'"""

UNPACK_RELATION = f"""
    SELECT response_id, position, {responses_sql.integer("product_id[0]")} AS id,
        {responses_sql.relation_name("product_id")} AS name
    FROM {responses_sql.build_records_subquery("true")} WHERE json_exists(rec, '$.product_id')"""

SCAN_CATEGORIES = responses_sql.build_latest_categories_query()

SCAN_VARIANTS = "SELECT * FROM product_variants"

SCAN_SESSIONS = "SELECT * FROM pos_sessions"

SCAN_QUANTS = f"SELECT * FROM {sql.INTERNAL_STOCK}"

SCAN_DONE_MOVES = f"SELECT move_id, product_id, src, dst, qty, ts, reference, label FROM {sql.DONE_MOVES}"

SCAN_MOVES_IN_PERIOD = (
    f"{SCAN_DONE_MOVES} WHERE ts BETWEEN {sql.SEASON_START} AND {sql.SEASON_END}"
)

SCAN_ORDERS = f"SELECT * FROM {sql.ORDERS} WHERE ts BETWEEN {sql.SEASON_START} AND {sql.SEASON_END}"

SCAN_PAYMENTS = f"SELECT * FROM {sql.PAYMENTS} WHERE ts BETWEEN {sql.SEASON_START} AND {sql.SEASON_END}"

SCAN_SALE_LINES = f"SELECT * FROM {sql.SALE_LINES} WHERE ts >= {sql.SEASON_START} AND ts < {sql.SEASON_END}"

FILTER_COMPANY = f"SELECT * FROM {sql.ORDERS} WHERE company_id = 1"

KEEP_COLUMNS = (
    f"SELECT label, category, location, uom, quantity FROM {sql.INTERNAL_STOCK}"
)

SORT_QUANTS = f"""{SCAN_QUANTS} ORDER BY location, inventory_date NULLS LAST, product_id, package_id NULLS LAST,
    lot_id NULLS LAST, owner_id NULLS LAST, quant_id"""

SORT_MOVES = f"{SCAN_DONE_MOVES} ORDER BY ts, move_id"

LIMIT_ROWS = f"{SCAN_DONE_MOVES} ORDER BY ts DESC, move_id DESC LIMIT 80"
