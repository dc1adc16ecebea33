"""Suffix array construction with SA-IS (Nong, Zhang and Chan 2009), and permuted LCP arrays."""

import numpy as np

from tillbook.llm.vectors import lengths_to_offsets, expand_ranges, find_runs

_PENDING = -1
_MIN_BATCH_SIZE = 48
_MAX_BATCH_SIZE = 1 << 15
_SCALAR_STEPS = 256
_COMPARE_CHUNK_SIZE = 1 << 16


def build_suffix_array(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Return suffix start positions in sorted order, empty suffix first. Symbols must be in [0, `alphabet_size`)."""
    text = np.zeros(
        len(symbols) + 1, np.int16 if alphabet_size < 2**15 - 1 else np.int32
    )
    text[:-1] = symbols
    text[:-1] += 1
    return _sort_suffixes(text, alphabet_size + 1)


def _sort_suffixes(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Sort suffixes recursively with SA-IS. `text` must end with a unique sentinel 0."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=alphabet_size))

    # Induced sorting from unsorted leftmost S-type (LMS) positions sorts the LMS substrings.
    sa = _induced_sort(
        text,
        is_s_type,
        bucket_offsets,
        lms_positions[np.argsort(text[lms_positions], kind="stable")],
    )
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[sa[is_lms[sa]]]
    del sa
    ranks = _rank_lms_substrings(text, lms_positions, substring_order)
    n_distinct = int(ranks.max()) + 1
    suffix_order = (
        substring_order
        if n_distinct == len(ranks)
        else _sort_suffixes(ranks, n_distinct)
    )
    return _induced_sort(text, is_s_type, bucket_offsets, lms_positions[suffix_order])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last one's type."""
    is_s_type = np.append(text[:-1] < text[1:], True)
    ties = np.flatnonzero(text[:-1] == text[1:])
    starts, lengths = find_runs(ties - np.arange(len(ties)))
    is_s_type[ties] = np.repeat(is_s_type[ties[starts] + lengths], lengths)
    return is_s_type


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, in text order."""
    starts = lms_positions[substring_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[substring_order]
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    same_length_idx = np.flatnonzero(~is_new_rank)[1:]
    for chunk_start in range(0, len(same_length_idx), _COMPARE_CHUNK_SIZE):
        idx = same_length_idx[chunk_start : chunk_start + _COMPARE_CHUNK_SIZE]
        mismatches = (
            text[expand_ranges(starts[idx], lengths[idx])]
            != text[expand_ranges(starts[idx - 1], lengths[idx])]
        )
        is_new_rank[idx] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(lengths[idx])[:-1]
        )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[substring_order] = np.cumsum(is_new_rank, dtype=np.int32)
    return ranks


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_offsets: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Place `seeds` at their bucket tails, then induce L-type suffixes left to right and S-type right to left."""
    size = len(text)
    alphabet_size = len(bucket_offsets) - 1
    s_type_counts = np.bincount(text[is_s_type], minlength=alphabet_size)
    sub_bucket_sizes = np.column_stack(
        [np.diff(bucket_offsets) - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], alphabet_size), sub_bucket_sizes)

    # Suffix 0 has no predecessor, so 0 doubles as the placeholder for slots that stay empty in this scan.
    sa = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    seed_counts = np.bincount(text[seeds], minlength=alphabet_size)
    sa[expand_ranges(bucket_offsets[1:] - seed_counts, seed_counts)] = seeds
    _scan(sa, _predecessor_buckets(text, ~is_s_type), bucket_offsets[:-1].copy())

    sa[1:][is_s_slot[1:]] = _PENDING
    sa = sa[::-1].copy()
    _scan(sa, _predecessor_buckets(text, is_s_type), size - bucket_offsets[1:])
    return sa[::-1]


def _predecessor_buckets(text: np.ndarray, type_mask: np.ndarray) -> np.ndarray:
    """Return the bucket of each suffix's predecessor, or -1 if `type_mask` does not select the predecessor."""
    buckets = np.full(len(text), -1, text.dtype)
    buckets[1:] += (text[:-1] + 1) * type_mask[:-1]
    return buckets


def _scan(sa: np.ndarray, pred_buckets: np.ndarray, heads: np.ndarray) -> None:
    """Scan `sa` once, inserting each suffix's predecessor at the head of its bucket.

    Slots before the next pending one are independent and are processed as one vectorized batch. Periodic text
    produces batches too small to benefit from vectorization, so it falls back to a scalar loop.
    """
    sa_view = memoryview(sa)
    buckets_view = memoryview(pred_buckets)
    heads_view = memoryview(heads)
    pos, lookahead = 0, _SCALAR_STEPS
    while pos < len(sa):
        batch = sa[pos : pos + lookahead]
        batch = batch[: (batch == _PENDING).argmax() or len(batch)]
        lookahead = min(2 * len(batch) + _SCALAR_STEPS, _MAX_BATCH_SIZE)
        if len(batch) < _MIN_BATCH_SIZE:
            for suffix in sa_view[pos : pos + _SCALAR_STEPS]:
                if (bucket := buckets_view[suffix]) >= 0:
                    sa_view[head := heads_view[bucket]] = suffix - 1
                    heads_view[bucket] = head + 1
            pos += _SCALAR_STEPS
            continue
        buckets = pred_buckets.take(batch)
        source_idx = (buckets >= 0).nonzero()[0]
        source_idx = source_idx[buckets[source_idx].argsort(kind="stable")]
        buckets = buckets[source_idx].astype(np.int64)
        target_idx = (
            heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
        )
        sa[target_idx] = batch[source_idx] - 1
        np.add.at(heads, buckets, 1)
        pos += len(batch)


def compute_permuted_lcp(data: np.ndarray, sa: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each suffix's LCP length with the previous suffix in `sa`, in text order and capped at `max_lcp` bytes.

    With phi[i] as the suffix sorted before suffix i, PLCP[i] = PLCP[i + 1] + 1 if phi[i + 1] = phi[i] + 1 and the
    first bytes match (Karkkainen, Manzini and Puglisi 2009). Only the remaining, irreducible positions are compared.
    """
    size = len(data)
    phi = np.empty(size, np.int32)
    phi[sa[1:]] = sa[:-1]
    padded = np.pad(data, (0, max_lcp + 16))
    uint64_view = np.ndarray(size + max_lcp + 8, "<u8", padded, strides=(1,))
    is_reducible = np.append(phi[1:] == phi[:-1] + 1, False) & (data == padded[phi])
    irreducible = np.flatnonzero(~is_reducible)

    lcp = np.zeros(len(irreducible), np.int32)
    for chunk_start in range(0, len(irreducible), _COMPARE_CHUNK_SIZE):
        active = np.arange(
            chunk_start, min(chunk_start + _COMPARE_CHUNK_SIZE, len(irreducible))
        )
        for depth in range(0, max_lcp, 8):
            diff_bits = (
                uint64_view[irreducible[active] + depth]
                ^ uint64_view[phi[irreducible[active]] + depth]
            )
            lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            active = active[diff_bits == 0]
    stops = irreducible + np.minimum(
        lcp, size - np.maximum(irreducible, phi[irreducible])
    )
    plcp = np.repeat(
        stops.astype(np.int32), np.diff(irreducible, prepend=-1)
    ) - np.arange(size, dtype=np.int32)
    return np.minimum(plcp, max_lcp)
