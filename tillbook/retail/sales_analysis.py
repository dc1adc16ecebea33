"""Sales history analysis: monthly pivots, base product totals, rankings, discounts, margins and refunds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from tillbook.functions.numbers import (
    MONEY_SUM_TYPE,
    VALUE_SUM_TYPE,
    money_sum,
    coalesce_zero,
    qty_sum,
    safe_divide,
)
from tillbook.functions.times import local_month
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import as_of_join, with_row_number, with_running_values
from tillbook.operators.shaping import deduplicate
from tillbook.retail.orders import with_customer
from tillbook.settings import LOCAL_ZONE, Zone

_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def pivot_sales_by_month(
    lines: DataFrame, year: int, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Pivot sales per product into one column per local month of `year`, plus an all-time total."""
    deduped_lines = deduplicate(
        lines,
        "line_id",
        "product_id",
        local_month(col("ts"), zone).alias("month"),
        "price_total",
    )
    monthly_sums = [
        F.sum(when(col("month") == date(year, month_no, 1), col("price_total"))).alias(
            f"sales_{name}"
        )
        for month_no, name in enumerate(_MONTH_NAMES, start=1)
    ]
    return deduped_lines.groupBy("product_id").agg(
        *monthly_sums, F.sum("price_total").alias("sales_total")
    )


def _aggregate_product_totals(lines: DataFrame) -> DataFrame:
    return (
        deduplicate(lines, "line_id", "product_id", "qty", "price_total")
        .groupBy("product_id")
        .agg(F.sum("qty").alias("qty"), F.sum("price_total").alias("total_price"))
    )


def aggregate_by_base_product(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate sales per base product, with its best-selling variant. `catalog` must include `template_id`."""
    per_variant = _aggregate_product_totals(lines).withColumnRenamed(
        "total_price", "sales"
    )
    sales = col("sales")
    sort_key = when(sales.isNotNull(), struct(-sales, "product_id", "product", "sales"))
    per_template = (
        catalog.join(per_variant, "product_id", "left")
        .groupBy("template_id")
        .agg(
            qty_sum("qty").alias("qty"),
            money_sum(sales).alias("total_price"),
            count(sales).alias("variants_sold"),
            count_if(sales.isNull()).alias("variants_unsold"),
            F.min(sort_key).alias("best"),
        )
        .where(col("variants_sold") > 0)
    )
    total = col("total_price")
    return per_template.withColumns(
        {
            "best_product_id": col("best.product_id"),
            "best_product": col("best.product"),
            "best_share": when(total > 0, safe_divide(col("best.sales"), total)),
        }
    ).drop("best")


def rank_top_sellers(
    lines: DataFrame, top_n: int = 10, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return the `top_n` products by sales per category and local month, with their previous month's rank."""
    month = local_month(col("ts"), zone).alias("month")
    totals = (
        deduplicate(
            lines.dropna(subset=["category"]),
            "line_id",
            "category",
            month,
            "product_id",
            "price_total",
        )
        .groupBy("category", "month", "product_id")
        .agg(F.sum("price_total").alias("total_price"))
    )
    ranked = with_row_number(
        totals, "place", [desc("total_price"), "product_id"], keys=["category", "month"]
    )
    previous_ranks = ranked.select(
        "category",
        add_months("month", 1).alias("month"),
        "product_id",
        col("place").alias("previous_place"),
    )
    top_sellers = ranked.where(col("place") <= top_n)
    return top_sellers.join(
        previous_ranks, ["category", "month", "product_id"], "left"
    ).select(
        "category", "month", "place", "product_id", "total_price", "previous_place"
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each product with positive sales, by the cumulative share of higher-ranked products."""
    totals = (
        deduplicate(lines, "line_id", "product_id", "price_total")
        .groupBy("product_id")
        .agg(F.sum("price_total").alias("total_price"))
        .where(col("total_price") > 0)
    )
    ranked = with_running_values(
        totals,
        [],
        [desc("total_price"), "product_id"],
        sums={"place": lit(1), "running_total": col("total_price")},
    ).withColumn("running_total", col("running_total").cast(MONEY_SUM_TYPE))

    scaled_preceding_total = (col("running_total") - col("total_price")) * 100
    grand_total = col("_everything")
    abc_class = when(scaled_preceding_total < grand_total * a_percent, "A").when(
        scaled_preceding_total < grand_total * b_percent, "B"
    )
    return (
        ranked.withColumn("_everything", ranked.agg(money_sum("total_price")).scalar())
        .withColumn("abc_class", abc_class.otherwise("C"))
        .drop("_everything")
    )


def discounts(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Compare each product's sales value with its list value, using the latest list price fetched as of each sale."""
    sale_lines = deduplicate(
        lines.where(col("qty") > 0), "line_id", "product_id", "ts", "qty", "price_total"
    )
    prices = price_history.select(
        "product_id", col("fetched_at").alias("ts"), "list_price"
    )
    is_priced = col("list_price").isNotNull()
    totals = (
        as_of_join(sale_lines, prices, ["product_id"])
        .groupBy("product_id")
        .agg(
            count_if(is_priced).alias("priced_lines"),
            count_if(~is_priced).alias("unpriced_lines"),
            coalesce_zero(F.sum(col("qty") * col("list_price")), VALUE_SUM_TYPE).alias(
                "list_value"
            ),
            money_sum(when(is_priced, col("price_total"))).alias("sold_value"),
        )
    )
    list_value = col("list_value")
    return totals.withColumn(
        "discount_rate", safe_divide(list_value - col("sold_value"), list_value)
    )


def compute_gross_margin(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute each product's sales minus cost of goods sold, at current cost; null where the cost is unknown."""
    totals_with_cost = _aggregate_product_totals(lines).join(
        variants.select("product_id", "cost"), "product_id", "left"
    )
    sales = col("total_price")
    cost_value = (col("qty") * col("cost")).cast(VALUE_SUM_TYPE)
    return totals_with_cost.select(
        "product_id",
        "qty",
        sales,
        cost_value.alias("cost_value"),
        (sales - cost_value).cast(VALUE_SUM_TYPE).alias("margin"),
        when(sales > 0, safe_divide(sales - cost_value, sales)).alias("margin_rate"),
    )


def match_refunds(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each refund line to the same customer's latest prior purchase of that product, if any."""
    join_keys = ["customer_id", "product_id"]

    def get_customer_lines(condition: Column, how: str) -> DataFrame:
        deduped_lines = deduplicate(
            lines.where(condition), "line_id", "order_id", "product_id", "ts", "qty"
        )
        return with_customer(deduped_lines, orders, how=how).drop("order_id")

    refunds = get_customer_lines(col("qty") < 0, "left")
    purchases = lookup_join(
        get_customer_lines(col("qty") > 0, "inner"),
        refunds.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    sales = purchases.select(
        *join_keys,
        "ts",
        col("line_id").alias("sale_line_id"),
        col("ts").alias("sale_ts"),
        col("qty").alias("sale_qty"),
    )
    return as_of_join(refunds, sales, join_keys, strictly_before=True).select(
        "line_id",
        "product_id",
        "customer_id",
        "sale_line_id",
        "sale_ts",
        (F.abs("qty") > col("sale_qty")).alias("exceeds_sale"),
    )
