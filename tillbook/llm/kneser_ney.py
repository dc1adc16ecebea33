"""Distributed per-language n-gram model with modified Kneser-Ney smoothing (Chen and Goodman 1998).

The language is the leftmost symbol of every context, so a high-resource language is scored from its own counts while
a low-resource one backs off to the corpus-wide model. All n-grams are counted, with no pruning.

The model is never collected to the driver. N-grams of each order are hash-partitioned into buckets, and each bucket
stores an array of sorted hashes with their counts. Counts propagate from the highest order to the lowest, and
probabilities propagate back up. Senders deduplicate their n-grams and contexts, so frequent ones do not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct, xxhash64

from tillbook.llm.parcels import (
    ROWS,
    Exchange,
    Inbox,
    RecordType,
    MessageStream,
    apply_by_address,
    keep,
    serialize_rows,
)
from tillbook.llm.staging import materialize
from tillbook.llm.texts import null_to_empty, iter_text_chunks, hash_windows, hash_words
from tillbook.llm.vectors import (
    hash_to_bucket,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    sum_by_group,
)
from tillbook.operators.shaping import stack
from tillbook.workspace import delete_checkpoints

_GRAMS = RecordType("grams", symbols=np.uint64, count=np.int64)
_ASKED = RecordType("asked", bucket=np.int32)
_TABLE = RecordType("table", hash=np.uint64, count=np.int64)
# The context index and suffix index of each n-gram in a table, and the buckets that own those contexts and suffixes.
_LINKS = RecordType(
    "links",
    context=np.int32,
    context_bucket=np.int32,
    suffix=np.int32,
    suffix_bucket=np.int32,
)
# Follower statistics per context: the total count, and the number of followers with a count of 1, 2 and 3 or more.
_CONTEXTS = RecordType("contexts", hash=np.uint64, followers=np.int64)
_FOLLOWERS = RecordType("followers", followers=np.int64)
# Counts of counts: the address is a count from 1 to 5 (5 or more), and the weight is the number of such n-grams.
_SPECTRUM = RecordType("spectrum")
# Two log10 probabilities: one from the full counts, and one leaving out a single occurrence of the n-gram.
_ESTIMATES = RecordType("estimates", logs=np.float32)

# Sentinel for the start and end of a text, outside the Unicode code point range.
_EDGE = np.array([0x110000], np.uint64)
# Discounts for counts of 1, 2 and 3 or more, used when an order has too few rare n-grams to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_COUNTED_AT_ONCE = 1 << 18
_GRAMS_PER_BUCKET = 1 << 19
# Texts are joined to their probabilities in up to this many passes, so only a fraction is shuffled at a time.
_TURNS = 4


@dataclass(frozen=True)
class KneserNeyConfig:
    """Settings for a model over n-grams of `order` code points or words.

    Words and n-grams are identified by 64-bit hashes. Character models capture spelling and have few distinct
    n-grams. Word models also capture word order, but shuffle several times the corpus size, and copies of a text
    predict each other almost perfectly, so remove near-duplicates first.
    """

    unit: Literal["char", "word"] = "char"
    order: int = 4

    def __post_init__(self):
        if self.unit not in ("char", "word") or self.order < 1:
            raise ValueError(
                "the unit is 'char' or 'word', and the order is at least 1"
            )

    def symbols(self, data: bytes) -> np.ndarray:
        if self.unit == "word":
            return hash_words(data)
        return np.frombuffer(data.decode(errors="replace").encode("utf-32-le"), "<u4")


class _Level(NamedTuple):
    """One backoff level, holding n-grams of `width` symbols. Only the highest level starts with a language symbol."""

    width: int
    has_language: bool

    @property
    def shorter(self) -> "_Level":
        return _Level(self.width - 1, has_language=False)


def with_log_probability(
    docs: DataFrame,
    model: KneserNeyConfig = KneserNeyConfig(),
    train_filter: Column | None = None,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train on the rows matching `train_filter` (all by default) and replace every `text` with `log_probability`.

    The score is the log10 probability of the whole text and its end symbol, given its `lang`. N-grams in training
    texts are scored leave-one-out, so low-quality text does not look fluent just because it was in the training set.
    The discounts and vocabulary still come from the whole corpus.

    A null text is treated as empty, and a null language as a language of its own. Duplicate rows are each counted
    and each returned. With no training text every score is 0, and empty input returns no rows. Very long texts are
    processed in chunks, so memory scales with their distinct n-grams. Other columns are serialized through Arrow
    along with the texts, so select only the ones you need.
    """
    passthrough_df = docs.drop("text", "log_probability")
    row = struct("*")
    texts = docs.select(
        struct(*(row[name].alias(name) for name in passthrough_df.columns)).alias(
            "others"
        ),
        xxhash64("lang").alias("language"),
        lit(True if train_filter is None else train_filter)
        .eqNullSafe(True)
        .alias("trained"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    expected_blocks = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    exchange = Exchange.among(expected_blocks)
    blocks = exchange.in_blocks(
        texts, block_bytes, partial(_emit_ngrams, model, expected_blocks)
    )
    estimates = _estimate_distributed(
        exchange, _Level(model.order + 1, has_language=True), blocks, expected_blocks
    )

    schema = texts.select("others", lit(0.0).alias("log_probability")).schema
    num_passes = min(_TURNS, expected_blocks)
    messages = stack(ROWS.of(blocks), _ASKED.of(blocks), estimates)
    pass_id = pmod(xxhash64("to"), lit(num_passes))
    scored = [
        materialize(
            apply_by_address(
                partial(_score_block, model), schema, messages.where(pass_id == i)
            )
        )
        for i in range(num_passes)
    ]
    delete_checkpoints(blocks, estimates)
    return stack(*scored).select("others.*", "log_probability")


def _estimate_distributed(
    exchange: Exchange, level: _Level, requests: DataFrame, request_buckets: int
) -> DataFrame:
    """Count the n-grams in `requests` and all their lower orders, then respond with their log probabilities."""
    if request_buckets == 1:
        return keep(
            exchange.relay(partial(_estimate_single_bucket, level), _GRAMS.of(requests))
        )
    ngrams = _GRAMS.of(requests)
    buckets = _GRAMS.total_weight(requests) // _GRAMS_PER_BUCKET + 1
    count_messages = keep(exchange.relay(partial(_count, level, buckets), ngrams))
    spectrum = dict(_SPECTRUM.of(count_messages).groupBy("to").sum("weight").collect())
    lower_order = (
        [_estimate_distributed(exchange, level.shorter, count_messages, buckets)]
        if level.width > 1
        else []
    )
    follower_stats = exchange.relay(
        _aggregate_context_totals, _CONTEXTS.of(count_messages)
    )
    tables = _TABLE.of(count_messages), _LINKS.of(count_messages)
    responses = keep(
        exchange.relay(
            partial(_interpolate, level, spectrum),
            ngrams,
            *tables,
            follower_stats,
            *lower_order,
        )
    )
    delete_checkpoints(count_messages, *lower_order)
    return responses


def _estimate_single_bucket(level: _Level, inbox: Inbox) -> MessageStream:
    """Run the steps of `_estimate_distributed` locally when one bucket holds all n-grams of an order.

    Lower orders never have more n-grams, so they are estimated locally too.
    """
    count_messages = list(_count(level, 1, inbox))
    spectrum = {
        message.to: message.weight
        for message in count_messages
        if message.kind == _SPECTRUM.name
    }
    local_inbox = Inbox.holding(count_messages)
    lower_order = (
        _estimate_single_bucket(level.shorter, local_inbox) if level.width > 1 else []
    )
    combined_inbox = Inbox.holding(
        [*count_messages, *_aggregate_context_totals(local_inbox), *lower_order]
    )
    return _lookup_ngrams(
        inbox, *_compute_log_probabilities(level, spectrum, combined_inbox)
    )


class _TokenChunk(NamedTuple):
    """A chunk of a block's tokens: each token's `row` index and `gram` id, plus the `new` n-grams first seen here."""

    row: np.ndarray
    gram: np.ndarray
    new: np.ndarray


def _iter_segment_batches(
    model: KneserNeyConfig, texts: pa.Array
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield size-bounded batches of (row index, symbols) segments, each prefixed with its first symbol's context."""
    batch, size, context_size = [], 0, model.order - 1
    for row_idx, text in enumerate(texts):
        symbols = _EDGE.repeat(context_size)
        for chunk in chain(map(model.symbols, iter_text_chunks(text.as_py())), [_EDGE]):
            symbols = np.concatenate([symbols[len(symbols) - context_size :], chunk])
            batch.append((row_idx, symbols))
            if (size := size + len(chunk)) >= _COUNTED_AT_ONCE:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def _iter_token_chunks(
    model: KneserNeyConfig, rows: pa.RecordBatch
) -> Iterator[_TokenChunk]:
    """Yield a block's tokens in chunks, assigning n-gram ids in first-seen order. `rows` must be sorted by language."""
    languages = rows["language"].to_numpy().view(np.uint64)
    seen_keys = np.empty(0, np.uint64)
    num_evicted = 0
    seen_languages = seen_keys
    for batch in _iter_segment_batches(model, rows["text"]):
        segment_rows, segments = zip(*batch)
        symbols = np.concatenate(segments)
        sizes = np.array([len(segment) for segment in segments])
        token_counts = sizes + 1 - model.order
        starts = expand_ranges(lengths_to_offsets(sizes)[:-1], token_counts)
        token_rows = np.repeat(segment_rows, token_counts)
        keys = hash_windows(symbols, model.order)[starts] + np.repeat(
            languages.take(segment_rows), token_counts
        )
        encoded = pa.array(np.append(seen_keys, keys)).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()[len(seen_keys) :]
        representative_idx = np.empty(len(encoded.dictionary), np.int32)
        representative_idx[ngram_ids] = np.arange(len(ngram_ids), dtype=np.int32)
        new_idx = representative_idx[len(seen_keys) :]
        seen_keys = encoded.dictionary.to_numpy()
        windows = symbols[starts[new_idx, None] + np.arange(model.order)]
        yield _TokenChunk(
            token_rows,
            num_evicted + ngram_ids,
            np.column_stack([languages[token_rows[new_idx]], windows]),
        )
        # Evict the n-grams of earlier languages, since they cannot occur again.
        seen_languages = np.append(seen_languages, languages[token_rows[new_idx]])
        num_stale = int(np.count_nonzero(seen_languages != languages[token_rows[-1]]))
        seen_keys = seen_keys[num_stale:]
        seen_languages = seen_languages[num_stale:]
        num_evicted = num_evicted + num_stale


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    keys = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        keys = mix64(keys + symbols)
    return keys


def _emit_ngrams(
    model: KneserNeyConfig, buckets: int, block: int, rows: pa.RecordBatch
) -> MessageStream:
    # Sorting puts the n-grams' language symbols in long runs, which compress very well.
    rows = rows.sort_by("language")
    is_training = rows["trained"].to_numpy(zero_copy_only=False)
    new_ngrams = []
    counts = np.empty(0, np.int64)
    for chunk in _iter_token_chunks(model, rows):
        new_ngrams.append(chunk.new)
        counts = np.pad(counts, (0, len(chunk.new)))
        counts += np.bincount(chunk.gram[is_training[chunk.row]], minlength=len(counts))
    ngrams = np.concatenate(new_ngrams)
    bucket_ids = hash_to_bucket(_hash_ngrams(ngrams), buckets)
    yield serialize_rows(block, rows)
    yield _ASKED.parcel(block, bucket_ids)
    yield _GRAMS.scatter(bucket_ids, ngrams, counts, weight=len(ngrams))


def _count(level: _Level, buckets: int, inbox: Inbox) -> MessageStream:
    """Build a bucket's count table and emit its n-grams' contributions to their context and suffix counts."""
    symbols, counts = inbox.read(_GRAMS)
    ngrams = symbols.reshape(-1, level.width)
    keys, first_idx, ngram_ids = np.unique(
        _hash_ngrams(ngrams), return_index=True, return_inverse=True
    )
    ngrams, counts = ngrams[first_idx], sum_by_group(ngram_ids, counts, len(keys))
    yield _TABLE.parcel(inbox.address, keys, counts)
    for count, frequency in enumerate(np.bincount(np.minimum(counts, 5))[1:], 1):
        yield _SPECTRUM.parcel(count, weight=frequency)

    contexts, context_ids = np.unique(_hash_ngrams(ngrams[:, :-1]), return_inverse=True)
    suffixes, first_idx, suffix_ids = np.unique(
        _hash_ngrams(ngrams[:, 1:]), return_index=True, return_inverse=True
    )
    context_buckets = hash_to_bucket(contexts, buckets)
    suffix_buckets = hash_to_bucket(suffixes, buckets)
    yield _LINKS.parcel(
        inbox.address, context_ids, context_buckets, suffix_ids, suffix_buckets
    )
    follower_stats = [
        sum_by_group(context_ids, stat, len(contexts))
        for stat in (counts, counts == 1, counts == 2, counts > 2)
    ]
    yield _CONTEXTS.scatter(context_buckets, contexts, np.column_stack(follower_stats))
    if level.width > 1:
        # The corpus-wide model uses raw counts at its highest order, and continuation counts (the number of distinct
        # preceding symbols) at lower orders.
        adjusted_counts = sum_by_group(
            suffix_ids, counts if level.has_language else counts > 0, len(suffixes)
        )
        yield _GRAMS.scatter(
            suffix_buckets, ngrams[first_idx, 1:], adjusted_counts, weight=len(suffixes)
        )


def _aggregate_context_totals(inbox: Inbox) -> MessageStream:
    senders, keys, follower_stats = inbox.read_with_senders(_CONTEXTS)
    contexts, context_ids = np.unique(keys, return_inverse=True)
    totals = [
        sum_by_group(context_ids, stat, len(contexts))
        for stat in follower_stats.reshape(len(keys), -1).T
    ]
    yield _FOLLOWERS.scatter(senders, np.column_stack(totals)[context_ids])


def _interpolate(
    level: _Level, spectrum: dict[int, int], inbox: Inbox
) -> MessageStream:
    return _lookup_ngrams(inbox, *_compute_log_probabilities(level, spectrum, inbox))


def _lookup_ngrams(inbox: Inbox, keys: np.ndarray, logs: np.ndarray) -> MessageStream:
    """Look up the n-grams requested from a bucket and return their log probabilities to the senders."""
    senders, symbols, _ = inbox.read_with_senders(_GRAMS)
    yield _ESTIMATES.scatter(
        senders,
        logs[np.searchsorted(keys, _hash_ngrams(symbols.reshape(len(senders), -1)))],
    )


def _compute_log_probabilities(
    level: _Level, spectrum: dict[int, int], inbox: Inbox
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's sorted n-gram hashes with the full-count and leave-one-out log10 probability of each."""
    keys, counts = inbox.read(_TABLE)
    context_ids, context_buckets, suffix_ids, suffix_buckets = inbox.read(_LINKS)
    discounts = np.array(
        [0, *_estimate_discounts(*(spectrum.get(count, 0) for count in (1, 2, 3, 4)))]
    )
    follower_stats = inbox.answers(_FOLLOWERS, context_buckets)[0][context_ids]
    other_count_sum = follower_stats[:, 0] - counts
    other_discount_sum = (
        follower_stats[:, 1:] @ discounts[1:] - discounts[np.minimum(counts, 3)]
    )

    def compute_probability(count: np.ndarray, backoff_prob: np.ndarray) -> np.ndarray:
        discount = discounts[np.minimum(count, 3)]
        total = other_count_sum + count
        mass = count - discount + (other_discount_sum + discount) * backoff_prob
        return np.where(total > 0, mass / np.maximum(total, 1), backoff_prob)

    if level.width > 1:
        full_backoff, leave_one_out_backoff = 10 ** inbox.answers(
            _ESTIMATES, suffix_buckets
        )[0][suffix_ids].T.astype(np.float64)
    else:
        # Uniform distribution over the observed vocabulary plus one out-of-vocabulary symbol.
        full_backoff = leave_one_out_backoff = np.full(
            len(counts), 1 / (sum(spectrum.values()) + 1)
        )
    # A suffix's continuation count only drops when the n-gram's sole occurrence is left out.
    leave_one_out_backoff = np.where(
        (counts == 1) | level.has_language, leave_one_out_backoff, full_backoff
    )
    return (
        keys,
        np.log10(
            [
                compute_probability(counts, full_backoff),
                compute_probability(np.maximum(counts - 1, 0), leave_one_out_backoff),
            ]
        ).T,
    )


def _estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate the three discounts from the numbers of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        count
        - (count + 1) * ratio * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _score_block(model: KneserNeyConfig, inbox: Inbox) -> pa.Table:
    rows, (logs,) = inbox.rows(), inbox.answers(_ESTIMATES, *inbox.read(_ASKED))
    return pa.table(
        {
            "others": rows["others"],
            "log_probability": _sum_log_probs_per_text(model, rows, logs),
        }
    )


def _sum_log_probs_per_text(
    model: KneserNeyConfig, rows: pa.RecordBatch, logs: np.ndarray
) -> np.ndarray:
    is_training = rows["trained"].to_numpy(zero_copy_only=False)
    sums = np.zeros(rows.num_rows)
    for chunk in _iter_token_chunks(model, rows):
        sums += np.bincount(
            chunk.row, logs.take(2 * chunk.gram + is_training[chunk.row]), rows.num_rows
        )
    return sums
