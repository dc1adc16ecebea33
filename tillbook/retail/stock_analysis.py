"""Stock move analysis: month-end balances, reconciliation, stockouts, ageing, turnover and replenishment."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    make_date,
    map_from_entries,
    max_by,
    month,
    sequence,
    struct,
    when,
)

from tillbook.functions.numbers import (
    QTY_SUM_TYPE,
    VALUE_SUM_TYPE,
    coalesce_zero,
    qty_sum,
    safe_divide,
)
from tillbook.functions.packs import pack_size, whole_packs
from tillbook.functions.times import local_day, timestamp_lit, seconds_between
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_running_values
from tillbook.operators.shaping import deduplicate, stack
from tillbook.operators.time_filters import filter_by_period
from tillbook.retail import ledger
from tillbook.retail.stock import (
    get_own_locations,
    filter_own_stock,
    aggregate_stock,
    with_stock_levels,
)
from tillbook.settings import (
    CUSTOMERS,
    LOCAL_ZONE,
    PACK_RULES,
    SHOP,
    WAREHOUSE,
    PackRule,
    Period,
    Zone,
)

_STOCK_KEY = ["product_id", "location"]


def compute_month_end_stock(
    moves: DataFrame,
    quants: DataFrame,
    year: int,
    locations: Sequence[str] = (SHOP, WAREHOUSE),
) -> DataFrame:
    """Compute opening stock, receipts, issues and closing stock per product, location and UTC month of `year`."""
    # Moves before the year are bucketed as month 0. Moves after it, and the current stock, are month 13.
    month_no = (
        when(F.year("ts") < year, 0)
        .when(F.year("ts") > year, 13)
        .otherwise(month("ts"))
    )
    entries = ledger.get_location_entries(
        moves.where(col("src") != col("dst")), locations, month_no.alias("month_no")
    )
    stock = filter_own_stock(quants, locations).select(
        *_STOCK_KEY, "quantity", lit(13).alias("month_no")
    )

    flow_cols = ("qty_in", "qty_out")
    flows_by_month = map_from_entries(
        collect_list(struct("month_no", struct(*flow_cols)))
    )
    monthly_flows = (
        stack(entries, stock)
        .groupBy(*_STOCK_KEY, "month_no")
        .agg(*(F.sum(name).alias(name) for name in (*flow_cols, "quantity")))
        .groupBy(*_STOCK_KEY)
        .agg(qty_sum("quantity").alias("current"), flows_by_month.alias("calendar"))
        .withColumn("month_no", explode(sequence(lit(1), lit(13))))
        .withColumns(
            {
                name: coalesce_zero(
                    col("calendar")[col("month_no")][name], QTY_SUM_TYPE
                )
                for name in flow_cols
            }
        )
    )

    net_change = col("qty_in") - col("qty_out")
    month_desc_window = Window.partitionBy(*_STOCK_KEY).orderBy(desc("month_no"))
    change_since_opening = F.sum(net_change).over(
        month_desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    balances = monthly_flows.withColumn(
        "opening", (col("current") - change_since_opening).cast(QTY_SUM_TYPE)
    )
    return balances.where(col("month_no") <= 12).select(
        *_STOCK_KEY,
        make_date(lit(year), "month_no", lit(1)).alias("month"),
        "opening",
        *flow_cols,
        (col("opening") + net_change).cast(QTY_SUM_TYPE).alias("closing"),
    )


def _filter_mismatches(totals: DataFrame, left_col: str, right_col: str) -> DataFrame:
    difference = (col(left_col) - col(right_col)).cast(QTY_SUM_TYPE)
    return totals.withColumn("difference", difference).where(col("difference") != 0)


def reconcile_stock_with_moves(moves: DataFrame, quants: DataFrame) -> DataFrame:
    """Return the products and internal locations whose current stock differs from the net total of their moves."""
    combined = stack(
        ledger.explode_move_entries(ledger.get_done_moves(moves)),
        filter_own_stock(quants).select(*_STOCK_KEY, "quantity"),
    )
    totals = combined.groupBy(*_STOCK_KEY).agg(
        count("quantity").alias("stock_rows"),
        qty_sum("quantity").alias("stock_qty"),
        qty_sum(col("qty_in") - col("qty_out")).alias("moved_qty"),
    )
    return lookup_join(
        _filter_mismatches(totals, "stock_qty", "moved_qty"),
        get_own_locations(quants),
        ["location"],
        "left_semi",
    )


def sales_against_moves(
    lines: DataFrame, moves: DataFrame, variants: DataFrame, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return the products and local days where the quantity sold differs from the net quantity moved to customers."""
    day = local_day(col("ts"), zone).alias("day")
    combined = stack(
        deduplicate(lines, "line_id", "product_id", day, col("qty").alias("sold")),
        ledger.get_location_entries(moves, [CUSTOMERS], day),
    )
    totals = combined.groupBy("product_id", "day").agg(
        qty_sum("sold").alias("sold_qty"),
        qty_sum(col("qty_in") - col("qty_out")).alias("moved_qty"),
    )
    services = variants.where(col("product_type") == "service").select("product_id")
    return lookup_join(
        _filter_mismatches(totals, "sold_qty", "moved_qty"),
        services,
        ["product_id"],
        "left_anti",
    )


def find_stockout_periods(netted_ledger: DataFrame) -> DataFrame:
    """Find each run of consecutive out-of-stock rows in a netted ledger, and when a restocking move ended it."""
    is_out_of_stock = col("balance") <= 0
    was_out_of_stock = col("balance") - col("change") <= 0
    move_key = struct(*ledger.MOVE_SORT_COLUMNS)
    # Gaps and islands: rows in the same stockout share the same next restocking move.
    with_next_restock = with_running_values(
        netted_ledger.where(is_out_of_stock | was_out_of_stock),
        _STOCK_KEY,
        ledger.get_move_order_desc(),
        earlier={"restocked": when(~is_out_of_stock, move_key)},
    )
    stockouts = (
        with_next_restock.where(is_out_of_stock)
        .groupBy(*_STOCK_KEY, "restocked")
        .agg(
            F.min(move_key).alias("first"),
            count("*").alias("move_count"),
            F.min("balance").alias("lowest_balance"),
        )
    )
    return stockouts.select(
        "location",
        col("first.move_id").alias("first_move_id"),
        "product_id",
        col("first.ts").alias("started_at"),
        col("restocked.ts").alias("ended_at"),
        "move_count",
        "lowest_balance",
    )


def _is_move_between(src: str, dst: str) -> Column:
    return (col("src") == src) & (col("dst") == dst)


def plan_replenishment(
    variants: DataFrame,
    quants: DataFrame,
    moves: DataFrame,
    now: datetime,
    cover_period: timedelta = timedelta(days=90),
    rules: Sequence[PackRule] = PACK_RULES,
) -> DataFrame:
    """Compute the whole packs to send to the shop, assuming demand in the next `cover_period` equals the last."""
    is_sale = _is_move_between(SHOP, CUSTOMERS)
    is_return = _is_move_between(CUSTOMERS, SHOP)
    recent_moves = filter_by_period(
        moves, Period(now - cover_period, now), include_end=False
    ).where(is_sale | is_return)
    demand = (
        ledger.get_done_moves(recent_moves)
        .groupBy("product_id")
        .agg(qty_sum(when(is_sale, col("qty")).otherwise(-col("qty"))).alias("demand"))
    )
    units_per_pack = coalesce(pack_size(col("category"), col("uom"), rules), lit(1))
    active_variants = variants.where("active").select(
        "product_id", units_per_pack.alias("pack_size")
    )
    understocked = with_stock_levels(
        demand.join(active_variants, "product_id"), quants
    ).where(col("demand") > greatest("shop_qty", lit(0)))
    packs_needed = -whole_packs(col("shop_qty") - col("demand"), col("pack_size"))
    packs_available = greatest(
        whole_packs(col("warehouse_qty"), col("pack_size")), lit(0)
    )
    return understocked.select(
        "product_id",
        "demand",
        "shop_qty",
        "warehouse_qty",
        "pack_size",
        packs_needed.alias("packs_needed"),
        least(packs_needed, packs_available).alias("packs_to_send"),
    )


def compute_stock_ageing(
    moves: DataFrame,
    quants: DataFrame,
    today: date,
    age_limits: Sequence[int] = (30, 90, 180),
) -> DataFrame:
    """Bucket positive stock by age in days, assuming first in, first out (FIFO).

    Under FIFO the remaining stock is the newest receipts, so the stock within an age limit is the quantity
    received within that limit, capped at the quantity on hand. This avoids sorting the move history.
    """
    age = datediff(lit(today), col("ts").cast("date")).alias("age")
    receipts = ledger.get_done_moves(
        moves.where((col("src") != col("dst")) & (col("qty") > 0)), age
    )
    combined = stack(
        receipts.withColumnRenamed("dst", "location"),
        filter_own_stock(quants).select(*_STOCK_KEY, "quantity"),
    )

    on_hand = qty_sum("quantity")
    cumulative_receipts = [
        *(qty_sum(when(col("age") <= limit, col("qty"))) for limit in age_limits),
        qty_sum("qty"),
    ]
    cumulative_stock = [
        lit(0),
        *(least(on_hand, received_qty) for received_qty in cumulative_receipts),
        on_hand,
    ]
    bucket_names = [
        *(f"qty_{limit}" for limit in age_limits),
        "qty_older",
        "qty_unknown",
    ]
    buckets = [
        (upper - lower).cast(QTY_SUM_TYPE).alias(name)
        for name, lower, upper in zip(
            bucket_names, cumulative_stock, cumulative_stock[1:]
        )
    ]
    return (
        combined.groupBy(*_STOCK_KEY)
        .agg(on_hand.alias("on_hand"), *buckets)
        .where(col("on_hand") > 0)
    )


def find_idle_stock(
    catalog: DataFrame, quants: DataFrame, lines: DataFrame, unsold_since: datetime
) -> DataFrame:
    """Return in-stock variants with no sales since `unsold_since`, valued at cost. `catalog` must include `cost`."""
    last_sales = (
        lines.where(col("qty") > 0)
        .groupBy("product_id")
        .agg(F.max("ts").alias("last_sold_at"))
    )
    in_stock = with_stock_levels(catalog, quants).where(col("total_qty") > 0)
    last_sold_at = col("last_sold_at")
    is_idle = last_sold_at.isNull() | (last_sold_at < timestamp_lit(unsold_since))
    idle_stock = in_stock.join(last_sales, "product_id", "left").where(is_idle)
    cost_value = (col("total_qty") * col("cost")).cast(VALUE_SUM_TYPE)
    return idle_stock.select(
        "product_id",
        "product",
        "total_qty",
        cost_value.alias("cost_value"),
        last_sold_at,
    )


def turnover(
    moves: DataFrame, quants: DataFrame, period: Period, location: str = SHOP
) -> DataFrame:
    """Compute each product's turnover at a location: quantity sold in the period / time-weighted average stock.

    Negative stock is clamped to zero. The average is the final stock level minus the sum of each move's
    level change, weighted by the fraction of the period elapsed before that move.
    """
    start = timestamp_lit(period.start)
    end = timestamp_lit(period.end)
    is_sale = (
        _is_move_between(location, CUSTOMERS) & (col("ts") >= start) & (col("ts") < end)
    )
    entries = ledger.get_location_entries(moves, [location], "ts").withColumn(
        "sold", when(is_sale, col("qty"))
    )
    stock = filter_own_stock(quants, [location])
    changes = ledger.with_signed_change(entries, net_self_moves=True).drop(
        "qty_in", "qty_out"
    )
    # A location with no internal stock rows is treated as external and has no ledger.
    history = ledger.with_running_balance(
        changes.where(stock.exists()), aggregate_stock(stock)
    )

    stock_level = greatest("balance", lit(0))
    level_change = stock_level - greatest(col("balance") - col("change"), lit(0))

    def elapsed_micros(ts: Column) -> Column:
        return (
            seconds_between(start, least(greatest(ts, start), end)) * 1_000_000
        ).cast("decimal(18,0)")

    period_micros = elapsed_micros(end)
    time_weighted_sum = max_by(
        stock_level, struct(*ledger.MOVE_SORT_COLUMNS)
    ) * period_micros - F.sum(level_change * elapsed_micros(col("ts")))
    totals = history.groupBy("product_id").agg(
        safe_divide(time_weighted_sum, period_micros).alias("average_stock"),
        qty_sum("sold").alias("sold_qty"),
    )
    return totals.withColumn(
        "turnover", safe_divide(col("sold_qty"), col("average_stock"))
    )
