"""A persisted trigram index of catalog labels, for substring search without scanning the catalog.

A label that contains a query also contains each of its trigrams. A search therefore reads only the labels indexed under
the query's rarest trigram, then verifies each candidate. Entries are sorted so Parquet statistics can skip the rest.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    lower,
    sequence,
    substr,
    transform,
    when,
)

from tillbook.sources.store import Archive
from tillbook.workspace import checkpoint

# Each entry stores its full label, so index size is quadratic in label length. Longer labels are not tokenized.
MAX_TOKENIZED_LABEL_LENGTH = 200

# Sentinel keys, too short to collide with trigrams: one for all labels, one for long labels that every search must check.
_EVERY_LABEL, _LONG_LABEL = "", "*"
_COMPACTION_THRESHOLD = 8


class SearchIndex:
    """A trigram index stored in an archive."""

    def __init__(self, archive: Archive):
        self.spark = archive.spark
        self.entries = archive.table(
            "search_index", key=["product_id"], partition_by=["key_length"]
        )
        self._sizes = archive.table("search_index_sizes")

    def exists(self) -> bool:
        return self._sizes.exists()

    def refresh(self, catalog: DataFrame) -> Self:
        """Upsert entries for new or relabelled variants and delete those of removed variants, in a single operation."""
        labels = catalog.select("product_id", "product")
        if not self.entries.exists():
            self.entries.replace_all(_build_index_entries(labels))
        else:
            indexed_labels = self._filed_under([_EVERY_LABEL]).selectExpr(
                "product_id", "product AS filed_as"
            )
            changed = checkpoint(
                labels.join(indexed_labels, "product_id", "full").where(
                    "product IS DISTINCT FROM filed_as"
                )
            )
            if changed.isEmpty() and self.exists():
                return self
            self.entries.replace(
                _build_index_entries(changed.drop("filed_as")), keys=changed
            ).compact(_COMPACTION_THRESHOLD)
        # Counts only guide trigram selection. Stale counts, e.g. after an interrupted refresh, never cause missed matches.
        self._sizes.replace_all(
            self.entries.read().groupBy("key").count().orderBy("key")
        )
        return self

    def search(self, queries: Sequence[str]) -> DataFrame:
        """Return the same matches as `catalog.search` for a few queries. A query under three characters scans all labels."""
        unique_queries = list(dict.fromkeys(queries))
        # Lowercase in Spark to match the indexed labels; Python's rules differ for a few characters.
        lowercase_queries = (
            self.spark.range(1)
            .select(transform(_string_array_literal(unique_queries), lower))
            .first()[0]
        )
        trigrams_per_query = [
            sorted({query[i : i + 3] for i in range(len(query) - 2)})
            for query in lowercase_queries
        ]
        trigram_counts = dict(
            self._sizes.read()
            .where(col("key").isin(sum(trigrams_per_query, [])))
            .collect()
        )
        keys_per_query = [
            (
                [min(trigrams, key=lambda x: trigram_counts.get(x, 0)), _LONG_LABEL]
                if trigrams
                else [_EVERY_LABEL]
            )
            for trigrams in trigrams_per_query
        ]

        repeated_queries = [
            query for query, keys in zip(unique_queries, keys_per_query) for _ in keys
        ]
        query_key_pairs = arrays_zip(
            _string_array_literal(repeated_queries).alias("search_text"),
            _string_array_literal(sum(keys_per_query, [])).alias("asked_key"),
        )
        candidates = (
            self._filed_under(sum(keys_per_query, []))
            .select("*", inline(query_key_pairs))
            .where("key = asked_key")
        )
        matches = candidates.where(lower("product").contains(lower("search_text")))
        return matches.select("search_text", "product_id", "product")

    def _filed_under(self, keys: Sequence[str]) -> DataFrame:
        return self.entries.read().where(
            col("key_length").isin([*map(len, keys)]) & col("key").isin(list(keys))
        )


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")


def _build_index_entries(labels: DataFrame) -> DataFrame:
    lowercase_label = col("folded")
    length = F.length("folded")
    trigrams = transform(
        sequence(lit(1), length - 2), lambda pos: substr(lowercase_label, pos, lit(3))
    )
    keys = when(
        length > MAX_TOKENIZED_LABEL_LENGTH, _string_array_literal([_LONG_LABEL])
    ).when(length >= 3, array_distinct(trigrams))
    key = explode(
        array_append(keys.otherwise(_string_array_literal([])), _EVERY_LABEL)
    ).alias("key")
    entries = (
        labels.dropna()
        .withColumn("folded", lower("product"))
        .select(key, "product_id", "product")
    )
    # Including the id in the sort key lets range partitioning split a very common trigram across tasks, avoiding skew.
    return entries.withColumn("key_length", F.length("key")).orderBy(
        "key_length", "key", "product_id"
    )
