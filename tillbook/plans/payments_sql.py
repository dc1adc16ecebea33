"""DuckDB SQL equivalents of the queries in `plans.payments`."""

from tillbook.plans import sql_parts as sql

_IN_SEASON = f"BETWEEN {sql.SEASON_START} AND {sql.SEASON_END}"

_ACCOUNT_POSTINGS = f"""(
    SELECT payment_id, customer_id, customer, p.ts, o.ts AS ordered_at, amount, {sql.DEPOSIT_IN_OUT_COLUMNS}
    FROM {sql.PAYMENTS} p JOIN {sql.ORDERS} o USING (order_id)
    WHERE method = 'Customer Account' AND customer_id IS NOT NULL)"""


def build_payment_summary_query(payments: str) -> str:
    """Build a query that aggregates the given payments into four rows: Cash, Transfer, POS and TOTAL."""
    return f"""
        SELECT position, name, {sql.money_sum("amount")} AS total
        FROM (VALUES (1, 'Cash'), (2, 'Transfer'), (3, 'POS'), (4, 'TOTAL')) printed(position, name)
        LEFT JOIN {payments} ON method IN ('Cash', 'Transfer', 'POS') AND name IN (method, 'TOTAL')
        GROUP BY position, name"""


PAYMENT_SUMMARY = build_payment_summary_query(
    f"(SELECT * FROM {sql.PAYMENTS} WHERE ts {_IN_SEASON})"
)

CUSTOMER_DEPOSITS = f"""
    WITH details AS (SELECT * FROM {_ACCOUNT_POSTINGS} WHERE ts {_IN_SEASON} AND ordered_at {_IN_SEASON})
    SELECT false AS is_total, payment_id, customer, amount_in, amount_out FROM details
    UNION ALL
    SELECT true, NULL, 'TOTAL', {sql.money_sum("amount_in")}, {sql.money_sum("amount_out")} FROM details"""

COMPANY_TAKINGS = f"""
    SELECT company_id, {sql.TAKINGS_BY_METHOD}, {sql.ACCOUNT_SUM}, {sql.OTHER_SUM}, {sql.TAKINGS_TOTAL}
    FROM {sql.PAYMENTS} GROUP BY company_id"""

CUSTOMER_STATEMENTS = f"""
    SELECT payment_id, customer_id, ts, amount_in, amount_out,
        (sum(-amount) OVER (PARTITION BY customer_id ORDER BY ts, payment_id))::DECIMAL(28,2) AS balance
    FROM {_ACCOUNT_POSTINGS}"""

SETTLE_CUSTOMER_ACCOUNTS = f"""
    WITH laid_out AS (
        SELECT *, sum(abs(amount)) OVER (PARTITION BY customer_id, amount < 0 ORDER BY ts, payment_id) AS stop
        FROM {_ACCOUNT_POSTINGS} WHERE amount <> 0),
    shared AS (
        SELECT customer_id, d.payment_id AS deposit_id, p.payment_id AS purchase_id, d.ts AS paid, p.ts AS bought,
            least(d.stop, p.stop) - greatest(d.stop + d.amount, p.stop - p.amount) AS money
        FROM laid_out d JOIN laid_out p USING (customer_id) WHERE d.amount < 0 AND p.amount > 0 AND money > 0),
    rests AS (
        SELECT customer_id, if(amount < 0, payment_id, NULL), if(amount > 0, payment_id, NULL),
            TIMESTAMP '2025-01-01', if(amount > 0, ts, NULL),
            abs(amount) - (SELECT coalesce(sum(money), 0) FROM shared WHERE payment_id IN (deposit_id, purchase_id))
        FROM laid_out)
    SELECT customer_id, deposit_id, purchase_id, money::DECIMAL(18,2) AS amount,
        if(bought IS NULL, NULL, greatest(paid::DATE - bought::DATE, 0))::INT AS days_owed
    FROM (FROM shared UNION ALL FROM rests) WHERE money > 0"""

EXPORT_DEPOSIT_FILES = f"""
    SELECT unnest(['csv', 'json', 'parquet']) AS format, payment_id,
        strftime(ts + INTERVAL 1 HOUR, '%b %y') AS month, customer, amount_in, amount_out
    FROM {_ACCOUNT_POSTINGS}"""

ORDER_RECONCILIATION = f"""
    WITH totals AS (
        SELECT order_id, amount_total, coalesce(sold, 0)::DECIMAL(28,2) AS line_total,
            coalesce(paid, 0)::DECIMAL(28,2) AS paid_total
        FROM {sql.ORDERS}
        FULL JOIN (SELECT order_id, sum(price_total) AS sold FROM {sql.SALE_LINES} GROUP BY 1) USING (order_id)
        FULL JOIN (SELECT order_id, sum(amount) AS paid FROM {sql.PAYMENTS} GROUP BY 1) USING (order_id))
    SELECT *, CASE WHEN amount_total IS NULL THEN 'no_order' WHEN line_total <> amount_total THEN 'lines_differ'
        WHEN paid_total < amount_total THEN 'underpaid' WHEN paid_total > amount_total THEN 'overpaid'
        END AS finding
    FROM totals WHERE finding IS NOT NULL"""

SESSION_CASH_UP = f"""
    WITH kept AS (SELECT order_id, session_id, amount_total FROM {sql.ORDERS} WHERE state <> 'cancel'),
    billed AS (
        SELECT session_id, till, stop_at, count(order_id) AS order_count,
            {sql.money_sum("amount_total")} AS order_total
        FROM pos_sessions LEFT JOIN kept USING (session_id) GROUP BY ALL)
    SELECT session_id, till, order_count, order_total, {sql.TAKINGS_BY_METHOD}, {sql.ACCOUNT_SUM}, {sql.OTHER_SUM},
        ({sql.money_sum("amount")} - order_total)::DECIMAL(28,2) AS difference,
        count(*) FILTER (ts > stop_at) AS late_payments
    FROM billed LEFT JOIN kept USING (session_id) LEFT JOIN {sql.PAYMENTS} USING (order_id)
    GROUP BY session_id, till, order_count, order_total"""

RECENT_SESSIONS = """
    SELECT (row_number() OVER (ORDER BY start_at DESC, session_id DESC))::INT AS position, session_id, till,
        start_at + INTERVAL 1 HOUR AS start_local, stop_at + INTERVAL 1 HOUR AS stop_local, state
    FROM pos_sessions WHERE start_at IS NOT NULL QUALIFY position <= 80"""

DEFAULT_PERIOD = f"""
    SELECT max(session_id) AS session_id, coalesce(max(start_local), TIMESTAMP '2024-12-31 01:00:00') AS start_local,
        TIMESTAMP '2025-01-01 01:00:00' AS end_local
    FROM ({RECENT_SESSIONS}) WHERE position = 1"""


def _build_audit_query(table: str, key: str, orphan_predicate: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT {key}) AS repeated_rows,
            count(DISTINCT {key}) FILTER (synced_at > ts + INTERVAL 24 HOUR) AS late_rows,
            count(DISTINCT {key}) FILTER ({orphan_predicate}) AS orphan_rows
        FROM {table}"""


_IS_MISSING_ORDER = "order_id NOT IN (SELECT order_id FROM pos_orders)"
_IS_MISSING_PRODUCT = "product_id NOT IN (SELECT product_id FROM product_variants)"

AUDIT_EXPORTS = f"""
    {_build_audit_query("pos_lines", "line_id", f"{_IS_MISSING_ORDER} OR {_IS_MISSING_PRODUCT}")}
    UNION ALL {_build_audit_query("pos_orders", "order_id", "session_id NOT IN (SELECT session_id FROM pos_sessions)")}
    UNION ALL {_build_audit_query("pos_payments", "payment_id", _IS_MISSING_ORDER)}
    UNION ALL {_build_audit_query("stock_moves", "move_id", _IS_MISSING_PRODUCT)}"""

BUCKETED_PAYMENTS_ORDERS = f"""
    SELECT p.*, customer_id, customer FROM {sql.PAYMENTS} p JOIN {sql.ORDERS} o USING (order_id)
    WHERE p.ts {_IN_SEASON} AND o.ts {_IN_SEASON} AND customer_id IS NOT NULL"""

BUCKETED_ORDER_RECONCILIATION = ORDER_RECONCILIATION
