"""Near-duplicate detection with 64-bit SimHash fingerprints and pivot distance tables.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any pivot fingerprint. A table of distances to many pivots therefore prunes most pairs, and only the
remaining candidates are verified. To bound the number of fingerprints a task processes at once, they are first
partitioned into cells (buckets) by a subset of their bits, such that every near-duplicate pair shares a cell. Cells
start as coarse as this guarantee allows, and only oversized cells are split further.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from tillbook.llm.staging import BROADCAST_ROWS, broadcast_keys_if_small, materialize
from tillbook.llm.texts import per_text, iter_text_chunks
from tillbook.llm.vectors import mix64
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import lookup_join

HASH_SEED = 42
PIVOTS = 32

_ROWS_PER_TASK = 200_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text's word shingles as a signed long, after lower-casing A-Z.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text shorter than `shingle_words` is a
    single shingle. Null text or text with no words has fingerprint 0. Long texts are hashed in full, chunk by chunk.
    """

    def count_set_bits(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        return (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )

    def compute_simhash(data: bytes) -> int:
        bit_counts, n_shingles, words = 0, 0, []
        for chunk in iter_text_chunks(data):
            words += chunk.lower().split()
            bit_counts += count_set_bits(
                zip(*(words[offset:] for offset in range(shingle_words)))
            )
            n_shingles += (n_consumed := max(len(words) - shingle_words + 1, 0))
            del words[:n_consumed]
        if words and not n_shingles:
            bit_counts = count_set_bits([words])
        return int.from_bytes(
            np.packbits(bit_counts > n_shingles // 2), "little", signed=True
        )

    return per_text(compute_simhash, "long", text)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, max_cell_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that differ in at most `max_distance` bits.

    Transitively implied edges are omitted, so a dense group yields about one edge per member while every
    near-duplicate pair stays connected. Cells with more than `max_cell_size` members are split on additional bits.
    """
    masks = _refine_masks(0, max_distance)
    members_df = fingerprints_df.select(
        explode(_long_array_literal(masks)).alias("mask"), "fingerprint"
    )
    size = fingerprints_df.count() * len(masks)
    edge_dfs = []
    while True:
        members_df = members_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        oversized_cells_df = materialize(
            members_df.groupBy("mask", "bits")
            .count()
            .where(col("count") > max_cell_size)
        )
        # Safe to collect: there is one row per mask, and the masks depend only on the parameters.
        oversized_counts = dict(
            oversized_cells_df.groupBy("mask").sum("count").collect()
        )
        within_limit_df = (
            members_df.join(oversized_cells_df, ["mask", "bits"], "left_anti")
            if oversized_counts
            else members_df
        )
        edge_dfs.append(_find_edges_within_cells(within_limit_df, size, max_distance))
        if not oversized_counts:
            break
        refined_masks = {
            mask: _refine_masks(mask, max_distance) for mask in oversized_counts
        }
        refinement_map = map_from_arrays(
            _long_array_literal(list(refined_masks)),
            array(*map(_long_array_literal, refined_masks.values())),
        )
        over_limit_df = materialize(
            members_df.join(oversized_cells_df, ["mask", "bits"], "left_semi")
        )
        members_df = over_limit_df.select(
            explode(refinement_map[col("mask")]).alias("mask"), "fingerprint"
        ).distinct()
        size = sum(
            count * len(refined_masks[mask]) for mask, count in oversized_counts.items()
        )
        # A cell with `max_distance` free bits cannot be split further and has at most 2**max_distance members.
        max_cell_size = max(max_cell_size, 2**max_distance)

    all_edges_df = edge_dfs.pop()
    for edge_df in edge_dfs:
        all_edges_df = all_edges_df.union(edge_df)
    return all_edges_df.distinct()


def _long_array_literal(values: list[int]) -> Column:
    return lit(np.array(values, np.int64))


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Split the bits outside `mask` into `max_distance + 1` bands and return `mask` extended by each band.

    By the pigeonhole principle, every near-duplicate pair matches on at least one band.
    """
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    n_bands = max_distance + 1
    unsigned_masks = {
        (mask | sum(1 << bit for bit in free_bits[band::n_bands])) % 2**64
        for band in range(n_bands)
    }
    return sorted(value - 2**64 * (value >> 63) for value in unsigned_masks)


def _find_edges_within_cells(
    members_df: DataFrame, size: int, max_distance: int
) -> DataFrame:
    def find_edges(cells: pa.Table) -> pa.Table:
        a, b = _pivot_search(
            cells["mask"].to_numpy(), cells["fingerprint"].to_numpy(), max_distance
        )
        return pa.table({"a": a, "b": b})

    task_id = pmod(xxhash64("mask", "bits"), lit(size // _ROWS_PER_TASK + 1))
    by_task = members_df.select(task_id.alias("task"), "mask", "fingerprint").groupBy(
        "task"
    )
    return by_task.applyInArrow(find_edges, "a long, b long")


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int8)


def _pivot_search(
    masks: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest of the near-duplicate pairs within cells.

    Members are sorted by cell and by distance to the first pivot. Each is then compared with its successors in
    turn, until the cell ends or the first pivot's distance bound rules out the rest.
    """
    pivots = mix64(np.arange(1, PIVOTS + 1)).view(np.int64)
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    pivot_distances = np.column_stack(
        [_hamming_distance(nodes, pivot) for pivot in pivots]
    )
    order = np.lexsort((pivot_distances[node_ids, 0], fingerprints & masks, masks))
    masks, bits, node_ids = masks[order], (fingerprints & masks)[order], node_ids[order]

    forest = _SpanningForest(len(nodes))
    left, step = np.arange(len(fingerprints)), 0
    while len(left):
        step += 1
        left = left[left + step < len(fingerprints)]
        right = left + step
        within_bound = (
            pivot_distances[node_ids[right], 0] - pivot_distances[node_ids[left], 0]
            <= max_distance
        )
        left = left[
            (masks[left] == masks[right]) & (bits[left] == bits[right]) & within_bound
        ]
        a, b = node_ids[left], node_ids[left + step]
        is_candidate = (
            np.abs(pivot_distances[a] - pivot_distances[b]).max(axis=1) <= max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        is_match = _hamming_distance(nodes[a], nodes[b]) <= max_distance
        forest.add(a[is_match], b[is_match])
    a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
    return nodes[np.minimum(a, b)], nodes[np.maximum(a, b)]


class _SpanningForest:
    """Union-find structure that records only the edges connecting two different trees."""

    def __init__(self, size: int):
        self.links: list[tuple[int, int]] = []
        self._tree_of = np.arange(size)
        self._joined: dict[int, list[int]] = defaultdict(list)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        is_cross_tree = self._tree_of[a] != self._tree_of[b]
        for edge in zip(a[is_cross_tree].tolist(), b[is_cross_tree].tolist()):
            small_root, large_root = sorted(
                self._tree_of[list(edge)].tolist(),
                key=lambda root: len(self._joined[root]),
            )
            if small_root != large_root:
                moved_nodes = [small_root, *self._joined.pop(small_root)]
                self._tree_of[moved_nodes] = large_root
                self._joined[large_root] += moved_nodes
                self.links.append(edge)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_size: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each input row.

    `component_id` is the smallest id in the document's connected component, and `is_first` flags the document with
    that id, breaking ties by lowest `text_hash`. Fingerprints are deduplicated before any comparison. Texts with no
    words form one group. Duplicate rows each get the same result. Null ids sort last. Other columns are ignored,
    and empty input gives empty output.
    """
    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = connected_components(
        find_near_duplicate_edges(
            distinct_df.select("fingerprint"), max_distance, max_cell_size
        )
    )
    membership_df = components_df.select(col("node").alias("fingerprint"), "component")
    assigned_df = materialize(
        distinct_df.join(membership_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    canonical_df = assigned_df.groupBy("component").agg(F.min("first").alias("first"))
    canonical_lookup_df = lookup_join(
        assigned_df.drop("first"), canonical_df, ["component"]
    )
    return lookup_join(fingerprints_df, canonical_lookup_df, ["fingerprint"]).select(
        *fingerprints_df.columns,
        col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each group from `find_near_duplicate_groups`.

    Only the keys of duplicates are joined to the documents. With at most `broadcast_rows` such keys, the only texts
    shuffled are those of first documents that appear in multiple rows.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts_df = groups_df.groupBy(
        struct("doc_id", "text_hash").alias("key"), "is_first"
    ).count()
    duplicates_df = materialize(
        key_counts_df.where(~col("is_first") | (col("count") > 1))
    )
    keyed_df = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("key"),
        struct("*").alias("doc"),
    )
    deduped_df = keyed_df.join(
        broadcast_keys_if_small(duplicates_df.select("key"), broadcast_rows),
        "key",
        "left_anti",
    )
    repeated_keys_df = duplicates_df.where("is_first").select("key")
    if not repeated_keys_df.isEmpty():
        repeated_rows_df = keyed_df.join(
            broadcast_keys_if_small(repeated_keys_df, broadcast_rows),
            "key",
            "left_semi",
        )
        deduped_df = deduped_df.union(repeated_rows_df.dropDuplicates(["key"]))
    return deduped_df.select("doc.*")
