"""DuckDB SQL equivalents of the queries in `plans.stock`."""

from tillbook.plans import catalog_sql
from tillbook.plans import sql_parts as sql

_FOLLOWING_ROWS_WINDOW = """(PARTITION BY product_id, location ORDER BY ts, move_id
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""
_STOCK_ROW_NUMBER = """row_number() OVER (PARTITION BY product_id, location ORDER BY inventory_date NULLS LAST,
    package_id NULLS LAST, lot_id NULLS LAST, owner_id NULLS LAST, quant_id) = 1"""
_STOCK_TOTALS = f"""(
    SELECT product_id, location, count(*) AS stock_rows, sum(quantity) AS quantity
    FROM {sql.INTERNAL_STOCK} GROUP BY ALL)"""


def build_entries_sql(moves: str) -> str:
    """Build a subquery that explodes each move into one row per distinct source or destination location."""
    return f"""(
        SELECT *, (CASE WHEN dst = location THEN qty ELSE 0 END)::DECIMAL(18,3) AS qty_in,
            (CASE WHEN src = location THEN qty ELSE 0 END)::DECIMAL(18,3) AS qty_out
        FROM (SELECT *, unnest(list_distinct([src, dst])) AS location FROM {moves}))"""


def build_anchors_sql(stock: str) -> str:
    """Build a query that selects the first stock row per product and location."""
    return f"SELECT product_id, location, quant_id, quantity FROM {stock} QUALIFY {_STOCK_ROW_NUMBER}"


def build_ledger_sql(moves: str, stock: str) -> str:
    """Build the ledger query for the given moves and stock rows, with no location or date filter."""
    return f"""
        SELECT location, move_id, product_id, ts, reference, qty_in, qty_out,
            (coalesce(quantity, 0) - coalesce(
                sum(CASE WHEN dst = location THEN qty ELSE -qty END) OVER {_FOLLOWING_ROWS_WINDOW}, 0)
            )::DECIMAL(28,3) AS balance
        FROM {build_entries_sql(moves)} LEFT JOIN ({build_anchors_sql(stock)}) USING (product_id, location)"""


PACK_TEXT_SHORT = f"SELECT quant_id, packs, rest, qty_text FROM {sql.with_qty_text('stock_quants', 'quantity')}"

PACK_TEXT_LONG = f"SELECT quant_id, packs, rest, qty_text FROM {sql.with_qty_text('stock_quants', 'quantity', long=True)}"

_STOCK_LEVELS = f"""(
    SELECT product_id, product, c.category, c.uom,
        {sql.qty_sum("quantity", "location = 'SP/Stock'")} AS shop_qty,
        {sql.qty_sum("quantity", "location = 'WH/Stock'")} AS warehouse_qty,
        {sql.qty_sum("quantity", "location NOT IN ('SP/Stock', 'WH/Stock')")} AS other_qty,
        {sql.qty_sum("quantity")} AS total_qty
    FROM ({catalog_sql.VARIANT_CATALOG}) c LEFT JOIN {sql.INTERNAL_STOCK} USING (product_id) GROUP BY ALL)"""

STOCK_ON_HAND = f"""
    SELECT product_id, product, shop_qty, warehouse_qty, other_qty, total_qty, qty_text AS total_text
    FROM {sql.with_qty_text(_STOCK_LEVELS, "total_qty")}"""

INVENTORY_BY_LABEL = f"""
    WITH stock AS {sql.INTERNAL_STOCK}
    SELECT product_id, location, product,
        (SELECT count(*) FROM stock s WHERE s.location = c.location AND s.label = c.product) AS label_rows,
        (SELECT {sql.qty_sum("quantity")} FROM stock s
         WHERE s.location = c.location AND s.label = c.product) AS label_qty,
        (SELECT count(*) FROM stock s WHERE s.location = c.location AND s.product_id = c.product_id) AS id_rows,
        (SELECT {sql.qty_sum("quantity")} FROM stock s
         WHERE s.location = c.location AND s.product_id = c.product_id) AS id_qty
    FROM (SELECT *, unnest(['SP/Stock', 'WH/Stock']) AS location FROM ({catalog_sql.VARIANT_CATALOG})) c"""

STOCK_COUNT_SHEET = f"""
    SELECT quant_id,
        row_number() OVER (ORDER BY location, inventory_date NULLS LAST, product_id, package_id NULLS LAST,
            lot_id NULLS LAST, owner_id NULLS LAST, quant_id) AS position,
        location, inventory_date, product_id, quantity, {_STOCK_ROW_NUMBER} AS is_anchor
    FROM {sql.INTERNAL_STOCK}"""

STOCK_VALUATION = f"""
    SELECT CASE grouping(location, v.category) WHEN 0 THEN 'category' WHEN 1 THEN 'location' ELSE 'all' END AS level,
        location, v.category, count(*) AS stock_rows, count(*) - count(cost) AS uncosted_rows,
        coalesce(sum(quantity::DECIMAL(19,3) * cost), 0)::DECIMAL(38,5) AS cost_value,
        coalesce(sum(quantity::DECIMAL(19,3) * list_price), 0)::DECIMAL(38,5) AS retail_value
    FROM {sql.INTERNAL_STOCK} LEFT JOIN product_variants v USING (product_id)
    GROUP BY ROLLUP (location, v.category)"""

DONE_MOVES_IN_PERIOD = f"""
    SELECT move_id, row_number() OVER (ORDER BY ts, move_id) AS position, ts, reference, product_id, src, dst, qty
    FROM {sql.DONE_MOVES} WHERE ts BETWEEN {sql.SEASON_START} AND {sql.SEASON_END}"""

STOCK_LEDGER = f"""
    SELECT * FROM ({build_ledger_sql(sql.DONE_MOVES, sql.INTERNAL_STOCK)})
    WHERE location IN ('SP/Stock', 'WH/Stock') AND ts >= DATE '2024-03-01' AND ts < DATE '2024-11-30'"""

_FULL_LEDGER = f"""(
    SELECT * FROM ({build_ledger_sql(sql.DONE_MOVES, sql.INTERNAL_STOCK)}) WHERE location IN ('SP/Stock', 'WH/Stock'))"""

MONTH_LEDGER = (
    f"SELECT * FROM {_FULL_LEDGER} WHERE date_trunc('month', ts) = DATE '2024-03-01'"
)

REFRESH_LEDGER_MONTHS = f"""
    SELECT l.product_id, location, date_trunc('month', l.ts)::DATE AS month, count(*) AS move_count,
        {sql.qty_sum("CASE WHEN dst = location THEN qty ELSE -qty END")} AS net_change,
        last(balance ORDER BY l.ts, move_id) AS closing,
        if(max(max(synced_at)) OVER (PARTITION BY month) >= TIMESTAMP '2024-10-05', 2, 1) AS run_no
    FROM {_FULL_LEDGER} l JOIN {sql.DONE_MOVES} USING (move_id) GROUP BY l.product_id, location, month"""

STOCK_LEDGER_NETTED = f"""
    SELECT location, move_id, product_id, ts, (qty_in - qty_out)::DECIMAL(18,3) AS change,
        (coalesce(quantity, 0) - coalesce(sum(qty_in - qty_out) OVER {_FOLLOWING_ROWS_WINDOW}, 0))::DECIMAL(28,3) AS balance
    FROM {build_entries_sql(sql.DONE_MOVES)} LEFT JOIN {_STOCK_TOTALS} USING (product_id, location)
    WHERE location IN (SELECT location FROM {sql.INTERNAL_STOCK})"""

MONTH_END_STOCK = f"""
    WITH flows AS (SELECT * FROM {build_entries_sql(sql.DONE_MOVES)} WHERE src <> dst),
    months AS (
        SELECT product_id, location, make_date(2024, unnest(range(1, 13)), 1) AS month
        FROM (SELECT product_id, location FROM flows UNION SELECT product_id, location FROM {sql.INTERNAL_STOCK})
        WHERE location IN ('SP/Stock', 'WH/Stock')),
    closed AS (
        SELECT product_id, location, month,
            {sql.qty_sum("qty_in", "date_trunc('month', ts) = month")} AS month_in,
            {sql.qty_sum("qty_out", "date_trunc('month', ts) = month")} AS month_out,
            coalesce(max(quantity), 0) - {sql.qty_sum("qty_in - qty_out", "date_trunc('month', ts) > month")}
                AS closing
        FROM months LEFT JOIN flows USING (product_id, location)
        LEFT JOIN {_STOCK_TOTALS} USING (product_id, location)
        GROUP BY product_id, location, month)
    SELECT product_id, location, month, (closing - month_in + month_out)::DECIMAL(28,3) AS opening,
        month_in AS qty_in, month_out AS qty_out, closing::DECIMAL(28,3) AS closing
    FROM closed"""

STOCK_RECONCILIATION = f"""
    SELECT product_id, location, coalesce(stock_rows, 0) AS stock_rows,
        coalesce(quantity, 0)::DECIMAL(28,3) AS stock_qty, coalesce(moved, 0)::DECIMAL(28,3) AS moved_qty,
        (stock_qty - moved_qty)::DECIMAL(28,3) AS difference
    FROM {_STOCK_TOTALS}
    FULL JOIN (SELECT product_id, location, sum(qty_in - qty_out) AS moved
               FROM {build_entries_sql(sql.DONE_MOVES)} GROUP BY ALL) USING (product_id, location)
    WHERE location IN (SELECT location FROM {sql.INTERNAL_STOCK}) AND difference <> 0"""

SALES_AGAINST_MOVES = f"""
    SELECT product_id, day, coalesce(sold, 0)::DECIMAL(28,3) AS sold_qty,
        coalesce(moved, 0)::DECIMAL(28,3) AS moved_qty, (sold_qty - moved_qty)::DECIMAL(28,3) AS difference
    FROM (SELECT product_id, (ts + INTERVAL 1 HOUR)::DATE AS day, sum(qty) AS sold FROM {sql.SALE_LINES} GROUP BY ALL)
    FULL JOIN (SELECT product_id, (ts + INTERVAL 1 HOUR)::DATE AS day, sum(qty_in - qty_out) AS moved
               FROM {build_entries_sql(sql.DONE_MOVES)} WHERE location = 'Customers' GROUP BY ALL) USING (product_id, day)
    WHERE difference <> 0
        AND product_id NOT IN (SELECT product_id FROM product_variants WHERE product_type = 'service')"""

STOCKOUT_SPELLS = f"""
    WITH runs AS (
        SELECT *, count(*) FILTER (balance > 0) OVER history AS run, row_number() OVER history AS step,
            lead(ts) OVER history AS next_ts
        FROM ({STOCK_LEDGER_NETTED}) WINDOW history AS (PARTITION BY product_id, location ORDER BY ts, move_id))
    SELECT location, arg_min(move_id, step) AS first_move_id, product_id, min(ts) AS started_at,
        arg_max_null(next_ts, step) AS ended_at, count(*) AS move_count, min(balance) AS lowest_balance
    FROM runs WHERE balance <= 0 GROUP BY product_id, location, run"""

SHOP_REPLENISHMENT = f"""
    WITH wanted AS (
        SELECT product_id, ({sql.qty_sum("qty", "src = 'SP/Stock' AND dst = 'Customers'")}
            - {sql.qty_sum("qty", "src = 'Customers' AND dst = 'SP/Stock'")})::DECIMAL(28,3) AS demand
        FROM {sql.DONE_MOVES} WHERE ts >= DATE '2024-10-03' AND ts < DATE '2025-01-01' GROUP BY ALL)
    SELECT product_id, demand, shop_qty, warehouse_qty,
        CASE WHEN category = 'SEGO' THEN 1 WHEN category = 'ASO OKE' THEN 8 WHEN uom = 'Yards' THEN 15 ELSE 1 END
            AS pack_size,
        ceil((demand - shop_qty) / pack_size)::BIGINT AS packs_needed,
        greatest(0, least(packs_needed, floor(warehouse_qty / pack_size)))::BIGINT AS packs_to_send
    FROM wanted JOIN {_STOCK_LEVELS} USING (product_id)
    WHERE demand > 0 AND demand > shop_qty AND product_id IN (SELECT product_id FROM product_variants WHERE active)"""

STOCK_AGEING = f"""
    WITH receipts AS (
        SELECT product_id, dst AS location, qty, DATE '2025-01-01' - ts::DATE AS age,
            sum(qty) OVER (PARTITION BY product_id, dst ORDER BY ts DESC, move_id DESC) - qty AS newer
        FROM {sql.DONE_MOVES} WHERE src <> dst AND qty > 0),
    assigned AS (
        SELECT product_id, location, quantity, age,
            CASE WHEN newer < quantity THEN least(qty, quantity - newer) END AS taken
        FROM {_STOCK_TOTALS} LEFT JOIN receipts USING (product_id, location) WHERE quantity > 0)
    SELECT product_id, location, quantity::DECIMAL(28,3) AS on_hand,
        {sql.qty_sum("taken", "age <= 30")} AS qty_30, {sql.qty_sum("taken", "age BETWEEN 31 AND 90")} AS qty_90,
        {sql.qty_sum("taken", "age BETWEEN 91 AND 180")} AS qty_180, {sql.qty_sum("taken", "age > 180")} AS qty_older,
        (quantity - {sql.qty_sum("taken")})::DECIMAL(28,3) AS qty_unknown
    FROM assigned GROUP BY product_id, location, quantity"""

IDLE_STOCK = f"""
    SELECT product_id, product, total_qty, (total_qty::DECIMAL(20,3) * cost)::DECIMAL(38,5) AS cost_value,
        (SELECT max(ts) FROM pos_lines l WHERE l.product_id = v.product_id AND qty > 0) AS last_sold_at
    FROM {_STOCK_LEVELS} JOIN product_variants v USING (product_id)
    WHERE total_qty > 0
        AND product_id NOT IN (SELECT product_id FROM pos_lines WHERE qty > 0 AND ts >= DATE '2024-10-03')"""

STOCK_TURNOVER = f"""
    WITH shop AS (
        SELECT *, row_number() OVER history AS step, lead(ts, 1, TIMESTAMP '9999-01-01') OVER history AS next_ts
        FROM ({STOCK_LEDGER_NETTED}) WHERE location = 'SP/Stock'
        WINDOW history AS (PARTITION BY product_id ORDER BY ts, move_id)),
    levels AS (
        SELECT product_id, balance AS held, ts AS since, next_ts AS until FROM shop
        UNION ALL SELECT product_id, balance - change, TIMESTAMP '0001-01-01', ts FROM shop WHERE step = 1),
    averages AS (
        SELECT product_id, sum(greatest(held, 0)::DOUBLE * greatest(0,
            epoch_us(least(until, TIMESTAMP '2025-01-01')) - epoch_us(greatest(since, TIMESTAMP '2024-01-01'))))
            / (366 * 86400e6) AS average_stock
        FROM levels GROUP BY ALL),
    sold AS (
        SELECT product_id, {sql.qty_sum("qty", "src = 'SP/Stock' AND dst = 'Customers' AND year(ts) = 2024")}
            AS sold_qty
        FROM {sql.DONE_MOVES} GROUP BY ALL)
    SELECT *, sold_qty::DOUBLE / nullif(average_stock, 0) AS turnover FROM averages JOIN sold USING (product_id)"""


def build_inventory_sql(catalog: str, stock: str) -> str:
    """Build the full inventory list query for the given catalog and stock rows."""
    lines = f"""(
        SELECT c.*, quant_id, coalesce(quantity, 0)::DECIMAL(18,3) AS quantity
        FROM (SELECT *, unnest(['SP/Stock', 'WH/Stock']) AS location FROM ({catalog})) c
        LEFT JOIN {stock} USING (product_id, location)
        WHERE c.category IS NOT NULL AND (location = 'SP/Stock' OR quant_id IS NOT NULL))"""
    return f"""
        SELECT (dense_rank() OVER (ORDER BY location, category))::INT AS section_no, {sql.SECTION_TITLE} AS title,
            row_number() OVER (PARTITION BY location, category ORDER BY product, product_id, quant_id) AS row_no,
            location, category, product_id, product, quant_id, quantity, qty_text
        FROM {sql.with_qty_text(lines, "quantity")}"""
