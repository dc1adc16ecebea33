"""DuckDB SQL equivalents of the queries in `plans.sales`."""

from tillbook.plans import catalog_sql, payments_sql, pictures_sql, responses_sql
from tillbook.plans import sql_parts as sql

_SALES_COLUMNS = (
    "product_id, label, category, product, uom, qty, qty_text, unit_price, total_price"
)


def build_sales_subquery(periods: str) -> str:
    """Build a subquery of sales by variant for each (`request_id`, `start_utc`, `end_utc`) row in `periods`."""
    totals = f"""(
        SELECT request_id, product_id, label, category, {sql.short_label("label")} AS product, uom,
            {sql.qty_sum("qty")} AS qty, avg(unit_price)::DOUBLE AS unit_price,
            {sql.money_sum("price_total")} AS total_price,
            sum(unit_price) AS price_sum, nullif(count(unit_price), 0) AS priced_lines
        FROM {periods} JOIN {sql.SALE_LINES} ON ts >= start_utc AND ts < end_utc
        JOIN (SELECT category, arg_min(uom, product_id) AS uom FROM product_variants GROUP BY 1) USING (category)
        GROUP BY request_id, product_id, label, category, uom)"""
    return sql.with_qty_text(totals, "qty")


def build_season_sales_subquery() -> str:
    """Build a subquery of sales by variant for the season."""
    return build_sales_subquery(
        f"(SELECT 0 AS request_id, {sql.SEASON_START} AS start_utc, {sql.SEASON_END} AS end_utc)"
    )


SALES_BY_VARIANT = f"SELECT {_SALES_COLUMNS} FROM {build_season_sales_subquery()}"

_SEASON_LINES = f"(SELECT * FROM {sql.SALE_LINES} WHERE ts >= {sql.SEASON_START} AND ts < {sql.SEASON_END})"

UNREPORTED_SALES = f"""
    SELECT *, CASE WHEN category IS NULL THEN 'no_category' ELSE 'category_not_in_catalog' END AS reason
    FROM (
        SELECT product_id, label, category, {sql.qty_sum("qty")} AS qty, {sql.money_sum("price_total")} AS total_price
        FROM {_SEASON_LINES} GROUP BY product_id, label, category
        EXCEPT SELECT product_id, label, category, qty, total_price FROM {build_season_sales_subquery()})"""

GROSS_MARGIN = f"""
    SELECT product_id, {sql.qty_sum("l.qty")} AS qty, {sql.money_sum("price_total")} AS total_price,
        sum(l.qty::DECIMAL(19,3) * cost)::DECIMAL(38,5) AS cost_value,
        (total_price - cost_value)::DECIMAL(38,5) AS margin,
        CASE WHEN total_price > 0 THEN margin::DOUBLE / total_price::DOUBLE END AS margin_rate
    FROM {_SEASON_LINES} l LEFT JOIN product_variants USING (product_id) GROUP BY product_id"""

_CURRENT_SHIFT = f"""(
    SELECT 0 AS request_id, start_local - INTERVAL 1 HOUR AS start_utc, end_local - INTERVAL 1 HOUR AS end_utc
    FROM ({payments_sql.DEFAULT_PERIOD}))"""

CURRENT_SHIFT_SALES = f"""
    SELECT {_SALES_COLUMNS}, path, link
    FROM {build_sales_subquery(_CURRENT_SHIFT)} JOIN ({pictures_sql.RESOLVE_PICTURE_LINKS}) USING (label, category)"""

SHORT_LABELS = f"""
    SELECT *, string_split(product, ' ')[1] AS base_name, string_split(product, ' ')[2] AS colour
    FROM (SELECT DISTINCT label, {sql.short_label("label")} AS product FROM pos_lines)"""

_MONTH_COLUMNS = ", ".join(
    f"(sum(price_total) FILTER ({sql.local_month('ts')} = make_date(2024, {month_no}, 1)))::DECIMAL(28,2)"
    f" AS sales_{month_name}"
    for month_no, month_name in enumerate(
        "jan feb mar apr may jun jul aug sep oct nov dec".split(), start=1
    )
)

MONTHLY_SALES_PIVOT = f"""
    SELECT product_id, {_MONTH_COLUMNS}, {sql.money_sum("price_total")} AS sales_total
    FROM {sql.SALE_LINES} GROUP BY product_id"""

SALES_BY_BASE_PRODUCT = f"""
    WITH ranked AS (
        SELECT template_id, product_id, product, sold, sales,
            row_number() OVER (PARTITION BY template_id ORDER BY sales DESC NULLS LAST, product_id) AS place
        FROM product_variants JOIN ({catalog_sql.VARIANT_CATALOG}) USING (product_id)
        LEFT JOIN (SELECT product_id, sum(qty) AS sold, sum(price_total) AS sales FROM {sql.SALE_LINES} GROUP BY 1)
            USING (product_id))
    SELECT template_id, {sql.qty_sum("sold")} AS qty, {sql.money_sum("sales")} AS total_price,
        count(sales) AS variants_sold, count(*) - count(sales) AS variants_unsold,
        arg_min(product_id, place) AS best_product_id, arg_min(product, place) AS best_product,
        CASE WHEN sum(sales) > 0 THEN max(sales)::DOUBLE / sum(sales)::DOUBLE END AS best_share
    FROM ranked GROUP BY template_id HAVING count(sales) > 0"""

TOP_SELLERS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY category, month ORDER BY total_price DESC, product_id) AS place
        FROM (SELECT category, {sql.local_month("ts")} AS month, product_id,
                  {sql.money_sum("price_total")} AS total_price
              FROM {sql.SALE_LINES} WHERE category IS NOT NULL GROUP BY ALL))
    SELECT r.category, r.month, r.place, r.product_id, r.total_price, earlier.place AS previous_place
    FROM ranked r LEFT JOIN ranked earlier ON earlier.category = r.category AND earlier.product_id = r.product_id
        AND earlier.month = r.month - INTERVAL 1 MONTH
    WHERE r.place <= 10"""

ABC_CLASSES = f"""
    SELECT product_id, total_price, row_number() OVER ranking AS place,
        (sum(total_price) OVER ranking)::DECIMAL(28,2) AS running_total,
        CASE WHEN running_total - total_price < 0.80 * sum(total_price) OVER () THEN 'A'
             WHEN running_total - total_price < 0.95 * sum(total_price) OVER () THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT product_id, {sql.money_sum("price_total")} AS total_price FROM {sql.SALE_LINES} GROUP BY 1)
    WHERE total_price > 0 WINDOW ranking AS (ORDER BY total_price DESC, product_id)"""

DISCOUNTS_AGAINST_LIST = f"""
    SELECT l.product_id, count(list_price) AS priced_lines, count(*) - count(list_price) AS unpriced_lines,
        coalesce(sum(qty::DECIMAL(19,3) * list_price), 0)::DECIMAL(38,5) AS list_value,
        {sql.money_sum("price_total", "list_price IS NOT NULL")} AS sold_value,
        (list_value - sold_value)::DOUBLE / nullif(list_value, 0)::DOUBLE AS discount_rate
    FROM {sql.SALE_LINES} l LEFT JOIN ({responses_sql.VARIANT_HISTORY}) h
        ON h.product_id = l.product_id AND valid_from <= ts AND ts < coalesce(valid_to, TIMESTAMP '9999-01-01')
    WHERE qty > 0 GROUP BY l.product_id"""

REFUND_MATCHING = f"""
    WITH lines AS (SELECT l.*, customer_id FROM {sql.SALE_LINES} l LEFT JOIN {sql.ORDERS} USING (order_id))
    SELECT refund.line_id, refund.product_id, refund.customer_id, sale.line_id AS sale_line_id, sale.ts AS sale_ts,
        abs(refund.qty) > sale.qty AS exceeds_sale
    FROM lines refund LEFT JOIN lines sale ON sale.qty > 0 AND sale.product_id = refund.product_id
        AND sale.customer_id = refund.customer_id AND sale.ts < refund.ts
    WHERE refund.qty < 0
    QUALIFY row_number() OVER (PARTITION BY refund.line_id ORDER BY sale.ts DESC, sale.line_id DESC) = 1"""

REFILE_LATE_SALES = f"""
    SELECT {sql.local_month("ts")} AS month, product_id, count(*) AS line_count, {sql.qty_sum("qty")} AS qty,
        {sql.money_sum("price_total")} AS total_price,
        CASE WHEN max(max(synced_at)) OVER (PARTITION BY month) >= DATE '2024-10-05' THEN 2 ELSE 1 END AS run_no
    FROM {sql.SALE_LINES} GROUP BY month, product_id"""

BASKET_PAIRS = """
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
        FROM (SELECT DISTINCT order_id, product_id FROM pos_lines WHERE qty > 0))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
        a.baskets AS baskets_a, b.baskets AS baskets_b,
        count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3"""

PRODUCT_FAMILIES = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
        FROM ({BASKET_PAIRS}) WHERE together >= 0.05 * (baskets_a + baskets_b - together)),
    reach AS (
        SELECT one AS product_id, one AS relative FROM links
        UNION SELECT product_id, other FROM reach JOIN links ON one = relative)
    SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reach GROUP BY product_id"""

_ALLOCATED_PAYMENT_COLUMNS = ", ".join(
    f"price_total::DOUBLE / nullif(sum(price_total) OVER whole_order, 0) * coalesce({method}, 0) AS {method}"
    for method in ("cash", "transfer", "pos", "account", "other")
)

SALES_FACT_TABLE = f"""
    SELECT line_id, (l.ts + INTERVAL 1 HOUR)::DATE AS day, order_id, session_id, till, o.company_id, customer_id,
        o.state, product_id, template_id, c.product, c.category, qty, price_total, {_ALLOCATED_PAYMENT_COLUMNS}
    FROM {sql.SALE_LINES} l LEFT JOIN {sql.ORDERS} o USING (order_id) LEFT JOIN pos_sessions USING (session_id)
    LEFT JOIN product_variants USING (product_id) LEFT JOIN ({catalog_sql.VARIANT_CATALOG}) c USING (product_id)
    LEFT JOIN (
        SELECT order_id, {sql.TAKINGS_BY_METHOD}, {sql.ACCOUNT_SUM}, {sql.OTHER_SUM} FROM {sql.PAYMENTS} GROUP BY order_id
    ) USING (order_id)
    WINDOW whole_order AS (PARTITION BY order_id)"""
