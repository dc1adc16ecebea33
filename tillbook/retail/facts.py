"""Denormalized sales fact table, so analysts do not have to join the exports themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.numbers import safe_divide
from tillbook.functions.times import local_day
from tillbook.operators.joins import lookup_join
from tillbook.operators.shaping import deduplicate, stack
from tillbook.retail.catalog import build_variant_catalog
from tillbook.retail.payments import sum_by_method, sum_other_methods
from tillbook.settings import LOCAL_ZONE, METHODS, PaymentMethods, Zone
from tillbook.sources.tables import Tables


def sales_facts(
    tables: Tables, zone: Zone = LOCAL_ZONE, methods: PaymentMethods = METHODS
) -> DataFrame:
    """Return each sales line with its order, till and product attributes and its allocated payments per method.

    Payments are allocated pro rata by each line's share of the order's line total, and are null if that total is 0.
    Unmatched foreign keys yield nulls. Order-level data is aggregated first, so the lines are joined only twice.
    """
    lines = deduplicate(
        tables.pos_lines,
        "line_id",
        "ts",
        "order_id",
        "product_id",
        "qty",
        "price_total",
    )
    order_cols = ["session_id", "company_id", "customer_id", "state"]
    grouped_by_order = stack(
        deduplicate(tables.pos_orders, "order_id", *order_cols),
        deduplicate(tables.pos_payments, "payment_id", "order_id", "method", "amount"),
        lines,
    ).groupBy("order_id")
    order_totals = grouped_by_order.agg(
        *(F.max(name).alias(name) for name in order_cols),
        F.sum("price_total").alias("line_total"),
        *sum_by_method(methods.known),
        sum_other_methods(methods),
    )
    orders_with_till = lookup_join(
        order_totals,
        tables.pos_sessions.select("session_id", "till"),
        ["session_id"],
        "left",
    )
    catalog = build_variant_catalog(
        tables.product_variants, tables.attribute_values, "template_id"
    )
    line_share = safe_divide(col("price_total"), col("line_total"))
    return lookup_join(
        lookup_join(lines, orders_with_till, ["order_id"], "left"),
        catalog,
        ["product_id"],
        "left",
    ).select(
        "line_id",
        local_day(col("ts"), zone).alias("day"),
        *("order_id", "session_id", "till", "company_id", "customer_id", "state"),
        *("product_id", "template_id", "product", "category", "qty", "price_total"),
        # Adding 0 normalizes the -0.0 that refunds produce for unused payment methods.
        *(
            (line_share * col(name) + 0).alias(name)
            for name in (*methods.known, "other")
        ),
    )
