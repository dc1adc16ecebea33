"""Stock moves and their running balances.

The ERP does not store historical balances, so they are computed backwards from the current stock (the anchor).
Moves and stock must therefore be exported at the same point in time.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    when,
)

from tillbook.functions.numbers import QTY_TYPE, QTY_SUM_TYPE
from tillbook.functions.times import timestamp_lit
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordered import with_row_number, with_running_values
from tillbook.operators.shaping import deduplicate, stack
from tillbook.operators.time_filters import filter_by_period, since
from tillbook.retail.stock import (
    get_first_stock_rows,
    get_own_locations,
    filter_own_stock,
    aggregate_stock,
)
from tillbook.settings import SHOP, WAREHOUSE, Period

MOVE_SORT_COLUMNS = ("ts", "move_id")
LEDGER_COLUMNS = (
    "location",
    "move_id",
    "product_id",
    "ts",
    "reference",
    "qty_in",
    "qty_out",
    "balance",
)


def get_move_order_desc() -> list[Column]:
    """Return descending sort expressions for `MOVE_SORT_COLUMNS`."""
    return [desc(name) for name in MOVE_SORT_COLUMNS]


def get_done_moves(moves: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return deduplicated completed moves with their ID, product, source, destination, quantity and `extra_cols`."""
    return deduplicate(
        moves.where(col("state") == "done"),
        "move_id",
        "product_id",
        "src",
        "dst",
        "qty",
        *extra_cols,
    )


def filter_moves_in_period(moves: DataFrame, period: Period | None) -> DataFrame:
    """Filter moves to the period, inclusive of both bounds."""
    return filter_by_period(moves, period, include_end=True)


def build_move_journal(moves: DataFrame, period: Period | None) -> DataFrame:
    """Return the period's completed moves with a `position` row number, assigned oldest first."""
    numbered = with_row_number(
        get_done_moves(filter_moves_in_period(moves, period), "ts", "reference"),
        "position",
        MOVE_SORT_COLUMNS,
    )
    return numbered.select(
        "move_id", "position", "ts", "reference", "product_id", "src", "dst", "qty"
    )


def explode_move_entries(moves: DataFrame) -> DataFrame:
    """Explode each move into one entry per affected `location`, with its `qty_in` and `qty_out`.

    A self-move (same source and destination) produces a single entry with both quantities set.
    """
    entries = moves.withColumn("location", explode(array_distinct(array("src", "dst"))))
    return entries.withColumns(
        {
            qty_col: when(col(location_col) == col("location"), col("qty"))
            .otherwise(0)
            .cast(QTY_TYPE)
            for qty_col, location_col in (("qty_in", "dst"), ("qty_out", "src"))
        }
    )


def filter_moves_by_location(moves: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Filter to moves whose source or destination is in `locations`."""
    return moves.where(
        col("src").isin(list(locations)) | col("dst").isin(list(locations))
    )


def get_location_entries(
    moves: DataFrame, locations: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Return the ledger entries of completed moves at the given locations."""
    # Spark cannot push a filter on the exploded column down to the scan, so also filter before exploding.
    return explode_move_entries(
        get_done_moves(filter_moves_by_location(moves, locations), *extra_cols)
    ).where(col("location").isin(list(locations)))


def get_own_location_entries(
    moves: DataFrame, quants: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the ledger entries of completed moves at all of the retailer's own locations."""
    return lookup_join(
        explode_move_entries(get_done_moves(moves, *extra_cols)),
        get_own_locations(quants),
        ["location"],
        "left_semi",
    )


def with_signed_change(entries: DataFrame, net_self_moves: bool = False) -> DataFrame:
    """Add each entry's signed `change`. A self-move counts as a receipt unless `net_self_moves` is set."""
    if net_self_moves:
        change = col("qty_in") - col("qty_out")
    else:
        change = when(col("dst") == col("location"), col("qty")).otherwise(-col("qty"))
    return entries.withColumn("change", change.cast(QTY_TYPE)).drop("src", "dst", "qty")


def with_running_balance(
    entries: DataFrame, anchors: DataFrame, product_col: str = "product_id"
) -> DataFrame:
    """Add the `balance` after each entry: the anchor `quantity` (0 if missing) minus every later `change`."""
    partition_keys = [product_col, "location"]
    # Union each anchor in as the first row of its partition to avoid a skewed join on high-volume products.
    history = stack(
        anchors.select(*partition_keys, col("quantity").alias("_anchor")), entries
    )
    with_prior_balance = with_running_values(
        history,
        partition_keys,
        [desc_nulls_first("ts"), desc("move_id")],
        sums={"_before": coalesce("_anchor", -col("change"))},
    )
    balance = (col("_before") + col("change")).cast(QTY_SUM_TYPE)
    return with_prior_balance.where(col("move_id").isNotNull()).select(
        *entries.columns, balance.alias("balance")
    )


def stock_ledger(
    moves: DataFrame,
    quants: DataFrame,
    start: date | None = None,
    end: date | None = None,
    *,
    locations: Sequence[str] = (SHOP, WAREHOUSE),
    products: Sequence[int] | Sequence[str] | None = None,
    match_on: Literal["product_id", "label"] = "product_id",
    sum_lots: bool = False,
    net_self_moves: bool = False,
) -> DataFrame:
    """Return quantity in, quantity out and balance per move and location for the UTC dates [`start`, `end`).

    The anchor is the first stock row in counting order, or the sum of all stock rows if `sum_lots` is set.
    `match_on` is the product key column, and `products` restricts the ledger to the given values
    of that key. The date range only filters rows and never affects a balance.
    """
    stock = filter_own_stock(quants, locations)
    if products is not None:
        moves, stock = (
            df.where(col(match_on).isin(list(products))) for df in (moves, stock)
        )
    if start is not None:
        # A balance depends only on later moves, so moves before `start` can be skipped but those after `end` cannot.
        moves = since(moves, timestamp_lit(start))

    label_cols = ["label"] if match_on == "label" else []
    entries = with_signed_change(
        get_location_entries(moves, locations, "ts", "reference", *label_cols),
        net_self_moves,
    )
    anchors = (
        aggregate_stock(stock, match_on)
        if sum_lots
        else get_first_stock_rows(stock, match_on)
    )
    ledger = with_running_balance(entries, anchors, match_on)
    if end is not None:
        ledger = ledger.where(col("ts") < timestamp_lit(end))
    return ledger.select(*LEDGER_COLUMNS)


def build_netted_ledger(moves: DataFrame, quants: DataFrame) -> DataFrame:
    """Build the full ledger for all own locations, where each balance equals the previous balance plus `change`."""
    entries = with_signed_change(
        get_own_location_entries(moves, quants, "ts"), net_self_moves=True
    )
    changes = entries.select("location", "move_id", "product_id", "ts", "change")
    return with_running_balance(changes, aggregate_stock(filter_own_stock(quants)))
