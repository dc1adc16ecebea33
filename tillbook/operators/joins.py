"""Equi-joins for data with skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from tillbook.workspace import checkpoint

BROADCAST_BYTES = 32 * 1024 * 1024
# Approximate maximum number of output rows per input row within one task, for non-broadcast joins.
FAN_OUT_PER_TASK = 64


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to `table` so that AQE can split skewed partitions. Null keys match only if `match_nulls` is set.

    Adaptive query execution (AQE) broadcasts `table` if it is small at runtime. Otherwise it splits skewed
    partitions, but only when both sides read directly from a shuffle. A table that was just grouped by the
    join keys would skip its shuffle and leave the hot key in one task. Null-safe equality hashes the keys
    differently, which forces a shuffle on each side.

    Deduplicate the input first: duplicate rows compress so well that Spark would not detect the skew.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    lookup_df = (
        table if match_nulls else table.dropna(subset=list(keys))
    ).withColumnsRenamed(aliases)
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df, join_conditions, how).drop(*aliases.values())


@dataclass(frozen=True)
class FanOut:
    """The side of a many-to-many join that has many matches for each row of the other side.

    AQE detects skew from partition input size, so it misses cases where a few keys produce most of
    the output. This side is therefore measured and broadcast if it is small. Otherwise each hot key is
    salted in proportion to its row count, and the remaining keys are joined without being split.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def measure(cls, table: DataFrame) -> "FanOut":
        """Checkpoint `table` and check whether it is small enough to broadcast."""
        checkpointed_df = checkpoint(table)
        return cls(checkpointed_df, _is_broadcastable(checkpointed_df))

    def prefilter(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi-join `rows` against this table to drop unmatched rows early."""
        if self.is_small:
            return rows.join(
                broadcast(self.table.select(*keys)), list(keys), "left_semi"
            )
        return lookup_join(
            rows,
            broadcast_if_small(self.table.select(*keys).distinct()),
            keys,
            "left_semi",
        )

    def join(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner-join `rows` to this table on `keys`, using a broadcast join if it is small and salting otherwise."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(keys))
        replicated_df, salted_df = self.salted(rows, keys)
        return replicated_df.join(salted_df, [*keys, "_salt"]).drop("_salt")

    def salted(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return `rows` replicated for each `_salt` of their key, and this table with one `_salt` assigned per row."""
        salt_counts = self.table.groupBy(*keys).agg(
            ceil(count("*") / FAN_OUT_PER_TASK).alias("_salts")
        )
        hot_keys = checkpoint(salt_counts.where(col("_salts") > 1))
        n_salts = coalesce("_salts", lit(1))
        replicated_df = lookup_join(rows, hot_keys, keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        salted_df = lookup_join(self.table, hot_keys, keys, "left").withColumn(
            "_salt", pmod(F.hash(*self.table.columns), n_salts)
        )
        return replicated_df.drop("_salts"), salted_df.drop("_salts")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` is small enough. AQE would only detect this after shuffling both sides."""
    return broadcast(table) if _is_broadcastable(table) else table


def _is_broadcastable(table: DataFrame) -> bool:
    return (
        table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES
