"""Batch DuckDB SQL equivalents of the final results of `plans.streams`."""

from tillbook.plans import responses_sql, stock_sql
from tillbook.plans import sql_parts as sql

STREAM_VARIANT_SALES = f"""
    SELECT (ts + INTERVAL 1 HOUR)::DATE AS day, product_id, count(*) AS line_count, {sql.qty_sum("qty")} AS qty,
        avg(unit_price)::DOUBLE AS unit_price, {sql.money_sum("price_total")} AS total_price
    FROM {sql.SALE_LINES} GROUP BY day, product_id"""

STREAM_HOURLY_TAKINGS = f"""
    SELECT company_id, date_trunc('hour', ts + INTERVAL 1 HOUR) AS hour_local, count(*) AS payment_count,
        {sql.TAKINGS_BY_METHOD}, {sql.TAKINGS_TOTAL}
    FROM {sql.PAYMENTS} WHERE method IN ('Cash', 'Transfer', 'POS') GROUP BY company_id, hour_local"""

STREAM_STOCK_BALANCES = f"""
    SELECT product_id, location, {sql.qty_sum("e.qty_in")} AS qty_in, {sql.qty_sum("e.qty_out")} AS qty_out,
        {sql.qty_sum("e.qty_in - e.qty_out")} AS balance,
        last(move_id ORDER BY ts, move_id) AS last_move_id, max(ts) AS last_ts
    FROM {stock_sql.build_entries_sql(sql.DONE_MOVES)} e GROUP BY product_id, location"""

STREAM_CUSTOMER_DEPOSITS = f"""
    SELECT payment_id, order_id, p.ts, customer_id, customer, {sql.DEPOSIT_IN_OUT_COLUMNS}
    FROM {sql.PAYMENTS} p JOIN {sql.ORDERS} USING (order_id)
    WHERE method = 'Customer Account' AND customer_id IS NOT NULL"""

STREAM_UNSETTLED_ORDERS = f"""
    SELECT order_id, o.ts, amount_total, {sql.money_sum("amount", "p.ts <= o.ts + INTERVAL 1 HOUR")} AS paid,
        (amount_total - paid)::DECIMAL(28,2) AS shortfall
    FROM {sql.ORDERS} o LEFT JOIN {sql.PAYMENTS} p USING (order_id)
    WHERE amount_total > 0 AND state <> 'cancel'
    GROUP BY order_id, o.ts, amount_total HAVING paid < amount_total"""

STREAM_RESPONSE_INGEST = f"""
    SELECT quant_id, product_id, location, quantity, response_id, fetched_at
    FROM ({responses_sql.build_latest_quants_query()})"""
