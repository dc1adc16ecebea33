"""Checkpoint and broadcast helpers for jobs that would otherwise shuffle corpus-sized data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.session import configured
from tillbook.workspace import checkpoint

# Maximum number of rows to broadcast, assuming at most 16 bytes per row.
BROADCAST_ROWS = 2_000_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Checkpoint `df` to shared storage and immediately clean up its upstream shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(df, partition_by)


def broadcast_keys_if_small(
    keys_df: DataFrame, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Count a materialized key table and add a broadcast hint if it is small. Larger tables use a shuffle join."""
    return broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, cells: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the rows whose `key` is in `keys_df`, plus some false positives, without shuffling `df`.

    Uses a blocked Bloom filter: each key sets three bits in one of `cells` 64-bit words. Only those words are
    broadcast, so `keys_df` can be of any size. At five keys per cell, the false positive rate is below 2%.
    """
    key_hash = xxhash64(key)
    cell = shiftrightunsigned(key_hash, 18) % cells
    one = lit(1).cast("long")
    bit_positions = (shiftright(key_hash, shift).bitwiseAND(63) for shift in (0, 6, 12))
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(cell.alias("_cell")).agg(bit_or(bitmask).alias("_bits"))
    might_contain = (cell == col("_cell")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
