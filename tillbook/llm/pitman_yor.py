"""Scoring documents with a hierarchical Pitman-Yor language model (Teh 2006), trained by Gibbs sampling.

Every word is the context of a restaurant that serves the words after it. Each table there sends a customer to the
parent restaurant that all contexts share, which in turn draws from a uniform distribution over the vocabulary
and one unknown word. Nothing is pruned: all words and pairs are counted, and neither is ever gathered in one place.

Words and pairs are each dealt into buckets by hash, so no frequent word or context burdens one task. A sweep has
two halves. The word buckets seat the parent and draw its word distribution, and for each context a Gamma variable
that stands in for its number of tables. Given those, all dishes are independent, and the pair buckets seat them in
parallel. Predictive probabilities are averaged over the last sweeps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import StructType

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
from tillbook.llm.seating import MAX_ENUMERATED_CUSTOMERS, sample_table_counts
from tillbook.llm.texts import hashed_words
from tillbook.llm.vectors import hash_to_bucket, lengths_to_offsets, mix64, sum_by_group
from tillbook.workspace import delete_checkpoints

# Per-block state: the tokens as block-local ids, and the bucket that owns each distinct word.
_TOKENS = RecordType(
    "tokens", token=np.int32, text_length=np.int64, word_bucket=np.int32
)
_WORDS = RecordType("words", hash=np.uint64, count=np.int32)
_WORD_IDS = RecordType("word_ids", word=np.int64)
_WORD_REQUESTS = RecordType("words_asked", block=np.int64, word=np.int32)
_VOCABULARY = RecordType("vocabulary", count=np.int64)
_PAIRS = RecordType("pairs", context=np.int64, word=np.int64, count=np.int32)
# Only pairs seen at least twice need sampling. `dish` is 2 + the index for those, and the count itself for the rest.
_DISHES = RecordType(
    "dishes", context=np.int32, word=np.int32, customers=np.int64, involved=np.int64
)
_PAIR_REQUESTS = RecordType("pairs_asked", block=np.int64, dish=np.int32)
_TABLE_COUNTS = RecordType("tables", tables=np.int64)
# Excess customers (customers minus tables) for each word, both as a context and as a dish.
_WORD_TABLE_COUNTS = RecordType(
    "sharing", word=np.int64, as_context=np.int64, as_dish=np.int64
)
_PARENT_STATE = RecordType(
    "parent",
    sweep=np.int64,
    context_tables=np.int64,
    customers=np.int64,
    tables=np.int64,
)
_NEW_TABLE_WEIGHTS = RecordType("appeal", of_context=np.float32, of_dish=np.float32)
_WORD_STATS = RecordType(
    "word_facts",
    count=np.int64,
    context_tables=np.int64,
    customers=np.int64,
    tables=np.int64,
)
_PAIR_STATS = RecordType(
    "pair_facts", customers=np.int64, sharing_in_all_samples=np.int64
)

_END_TOKEN_ID = 0
_BLOCKS_PER_WORD_BUCKET = 3
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Priors for the context and parent restaurants, and the length of the Markov chain.

    Dishes with more than `exact_up_to` customers are sampled with a close approximation. None samples all exactly.
    """

    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    exact_up_to: int | None = MAX_ENUMERATED_CUSTOMERS

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts lie strictly between 0 and 1")
        if min(self.strength, self.parent_strength, self.samples) <= 0:
            raise ValueError("strengths and the number of samples are positive")


class _CorpusStats(NamedTuple):
    word_buckets: int
    pair_buckets: int
    tokens: int = 0
    vocabulary: int = 0


class _GibbsSample(NamedTuple):
    """The sampler state after one sweep, including the parent restaurant's totals."""

    contexts: DataFrame
    parent: DataFrame
    parent_customers: int
    parent_tables: int


def score_with_pitman_yor(
    docs: DataFrame,
    train_filter: Column,
    model: PitmanYorConfig = PitmanYorConfig(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train on the documents that match `train_filter`, then score all documents.

    Tokens are ASCII-lowercased words, identified by 64-bit hashes, plus one end token. Each output row has `doc_id`,
    `trained`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the log10 probability of the
    text), `perplexity`, and `base_score` (the log10 probability under a unigram model with add-0.5 smoothing).

    Null or empty text consists of just the end token. Duplicate rows are each counted and scored, and ids may be
    null. With no training data every token is unknown, so every score is 0. Other columns are ignored, and empty
    input gives empty output. Documents are never split, so task memory scales with `block_bytes` or the longest text.
    """
    texts = docs.select(
        "doc_id", coalesce(train_filter, lit(False)).alias("trained"), "text"
    )
    expected_blocks = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    corpus = _CorpusStats(
        expected_blocks // _BLOCKS_PER_WORD_BUCKET + 1, expected_blocks
    )
    exchange = Exchange.among(expected_blocks)
    relay = exchange.relay

    blocks = exchange.in_blocks(texts, block_bytes, partial(_tokenise, corpus))
    words = keep(relay(partial(_assign_word_ids, corpus), _WORDS.of(blocks)))
    corpus = corpus._replace(
        tokens=_TOKENS.total_weight(blocks), vocabulary=_VOCABULARY.total_weight(words)
    )
    block_pairs = relay(
        partial(_emit_pairs, corpus),
        ROWS.of(blocks),
        _TOKENS.of(blocks),
        _WORD_IDS.of(words),
    )
    pairs = keep(relay(partial(_count_pairs, corpus, model), block_pairs))

    samples = list(
        _run_gibbs_sampler(exchange, corpus, model, _VOCABULARY.of(words), pairs)
    )
    parent_states = [_PARENT_STATE.of(s.parent) for s in samples]
    table_counts = [_TABLE_COUNTS.of(s.contexts) for s in samples]
    word_stats = relay(
        _emit_word_stats,
        _WORD_REQUESTS.of(words),
        _VOCABULARY.of(words),
        *parent_states
    )
    pair_stats = relay(
        partial(_emit_pair_stats, model.samples),
        _PAIR_REQUESTS.of(pairs),
        _DISHES.of(pairs),
        *table_counts
    )
    stats = keep(word_stats.unionByName(pair_stats))
    delete_checkpoints(
        pairs,
        *(sample.contexts for sample in samples),
        *(sample.parent for sample in samples)
    )

    parent_totals = np.array(
        [(sample.parent_customers, sample.parent_tables) for sample in samples]
    ).T
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    block_inputs = ROWS.of(blocks), _TOKENS.of(blocks), _WORD_IDS.of(words)
    scores = apply_by_address(
        partial(_score_block, corpus, model, *parent_totals),
        schema,
        *block_inputs,
        stats
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first appearance, and each key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _training_token_mask(rows: pa.RecordBatch, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(rows["trained"].to_numpy(zero_copy_only=False), lengths)


def _tokenise(corpus: _CorpusStats, block: int, rows: pa.RecordBatch) -> MessageStream:
    hashes, offsets = hashed_words(pc.ascii_lower(rows["text"]))
    words, tokens = _factorize(np.insert(hashes, offsets[1:], _END_TOKEN_ID))
    lengths = np.diff(offsets) + 1
    counts = np.bincount(
        tokens[_training_token_mask(rows, lengths)], minlength=len(words)
    )
    buckets = hash_to_bucket(words, corpus.word_buckets)
    yield serialize_rows(block, rows.drop_columns("text"))
    yield _TOKENS.parcel(block, tokens, lengths, buckets, weight=counts.sum())
    yield _WORDS.scatter(buckets, words, counts)


def _assign_word_ids(corpus: _CorpusStats, inbox: Inbox) -> MessageStream:
    """Assign each word an id that encodes its bucket and its rank within it. Frequent words get smaller ids."""
    blocks, hashes, counts = inbox.read_with_senders(_WORDS)
    unique_hashes, word_idx = np.unique(hashes, return_inverse=True)
    totals = sum_by_group(word_idx, counts, len(unique_hashes))
    frequency_order = np.argsort(-totals, kind="stable")
    yield _VOCABULARY.parcel(
        inbox.address, totals[frequency_order], weight=np.count_nonzero(totals)
    )
    ranks = np.argsort(frequency_order)[word_idx]
    yield _WORD_REQUESTS.parcel(inbox.address, blocks, ranks)
    yield _WORD_IDS.scatter(blocks, ranks * corpus.word_buckets + inbox.address)


class _BlockPairs:
    """The distinct (context, word) pairs in a block. The context of a document's first word is the end token."""

    def __init__(self, corpus: _CorpusStats, inbox: Inbox):
        self.tokens, self.lengths, self.word_buckets = inbox.read(_TOKENS)
        self.ids = inbox.answers(_WORD_IDS, self.word_buckets)[0][:, 0]
        keys = np.roll(self.tokens, 1).astype(np.int64) << 32 | self.tokens
        unique_keys, self.pair_of_token = np.unique(keys, return_inverse=True)
        self.context = unique_keys >> 32
        self.word = unique_keys & 0xFFFFFFFF
        self.buckets = hash_to_bucket(
            _pair_keys(self.ids[self.context], self.ids[self.word]), corpus.pair_buckets
        )


def _pair_keys(context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return mix64(context_ids) + word_ids.view(np.uint64)


def _emit_pairs(corpus: _CorpusStats, inbox: Inbox) -> MessageStream:
    pairs = _BlockPairs(corpus, inbox)
    counts = np.bincount(
        pairs.pair_of_token[_training_token_mask(inbox.rows(), pairs.lengths)],
        minlength=len(pairs.word),
    )
    yield _PAIRS.scatter(
        pairs.buckets, pairs.ids[pairs.context], pairs.ids[pairs.word], counts
    )


def _count_pairs(
    corpus: _CorpusStats, model: PitmanYorConfig, inbox: Inbox
) -> MessageStream:
    """Aggregate the pair counts and initialize the chain with the table counts expected under the power law."""
    blocks, context_ids, word_ids, counts = inbox.read_with_senders(_PAIRS)
    unique_keys, pair_idx = np.unique(
        _pair_keys(context_ids, word_ids), return_inverse=True
    )
    totals = sum_by_group(pair_idx, counts, len(unique_keys))
    needs_sampling = totals > 1
    yield _PAIR_REQUESTS.parcel(
        inbox.address,
        blocks,
        np.where(needs_sampling, 1 + np.cumsum(needs_sampling), totals)[pair_idx],
    )

    record_idx = np.empty(len(unique_keys), np.int64)
    record_idx[pair_idx] = np.arange(len(pair_idx))
    record_idx = record_idx[needs_sampling]
    customers = totals[needs_sampling]
    unique_word_ids, local_idx = np.unique(
        np.append(context_ids[record_idx], word_ids[record_idx]), return_inverse=True
    )
    dishes = *local_idx.reshape(2, -1), customers, unique_word_ids
    yield _DISHES.parcel(inbox.address, *dishes)
    yield from _emit_table_counts(
        corpus, dishes, np.rint(customers**model.discount).astype(np.int64)
    )


def _emit_table_counts(
    corpus: _CorpusStats, dishes: tuple[np.ndarray, ...], tables: np.ndarray
) -> MessageStream:
    context_idx, word_idx, customers, unique_word_ids = dishes
    context_excess, dish_excess = (
        sum_by_group(idx, customers - tables, len(unique_word_ids))
        for idx in (context_idx, word_idx)
    )
    ranks, buckets = np.divmod(unique_word_ids, corpus.word_buckets)
    yield _WORD_TABLE_COUNTS.scatter(
        buckets, ranks, context_excess, dish_excess, weight=dish_excess.sum()
    )


def _run_gibbs_sampler(
    exchange: Exchange,
    corpus: _CorpusStats,
    model: PitmanYorConfig,
    vocabulary: DataFrame,
    pairs: DataFrame,
) -> Iterator[_GibbsSample]:
    rng = np.random.default_rng(model.seed)
    relay = exchange.relay
    contexts, parent_tables = pairs, corpus.vocabulary
    last_sweep = model.burn_in + model.samples
    for sweep in range(last_sweep + 1):
        parent_customers = corpus.tokens - _WORD_TABLE_COUNTS.total_weight(contexts)
        new_table_mass = model.parent_discount * rng.gamma(
            model.parent_strength / model.parent_discount + parent_tables
        )
        sample_parent = partial(
            _sample_parent_tables,
            model,
            sweep,
            new_table_mass / (corpus.vocabulary + 1),
            parent_customers,
        )
        parent = keep(relay(sample_parent, vocabulary, _WORD_TABLE_COUNTS.of(contexts)))
        parent_tables = _PARENT_STATE.total_weight(parent)
        sample = _GibbsSample(contexts, parent, parent_customers, parent_tables)
        if sweep < last_sweep:
            contexts = keep(
                relay(
                    partial(_sample_context_tables, corpus, model, sweep),
                    _DISHES.of(pairs),
                    _NEW_TABLE_WEIGHTS.of(parent),
                )
            )
        if sweep > model.burn_in:
            yield sample
        else:
            delete_checkpoints(
                *(
                    checkpoint
                    for checkpoint in (sample.contexts, parent)
                    if checkpoint is not pairs
                )
            )


def _sample_parent_tables(
    model: PitmanYorConfig,
    sweep: int,
    new_table: float,
    all_customers: int,
    inbox: Inbox,
) -> MessageStream:
    """Sample the parent restaurant's table counts and send the new-table weights to the pair buckets."""
    rng = np.random.default_rng([model.seed, 2 * sweep + 1, inbox.address])
    (counts,) = inbox.read(_VOCABULARY)
    senders, word_idx, context_excess, dish_excess = inbox.read_with_senders(
        _WORD_TABLE_COUNTS
    )
    # A word's count as a context equals its token count, because the end token also precedes each document.
    context_tables, customers = (
        counts - sum_by_group(word_idx, excess, len(counts))
        for excess in (context_excess, dish_excess)
    )
    tables = sample_table_counts(
        customers,
        np.full(len(counts), new_table),
        model.parent_discount,
        rng,
        model.exact_up_to,
    )
    yield _PARENT_STATE.parcel(
        inbox.address, [sweep], context_tables, customers, tables, weight=tables.sum()
    )

    context_weights = model.discount * rng.gamma(
        model.strength / model.discount + context_tables
    )
    mass = rng.gamma(customers - model.parent_discount * tables) + new_table
    yield _NEW_TABLE_WEIGHTS.scatter(
        senders,
        context_weights[word_idx],
        mass[word_idx] / (model.parent_strength + all_customers),
    )


def _sample_context_tables(
    corpus: _CorpusStats, model: PitmanYorConfig, sweep: int, inbox: Inbox
) -> MessageStream:
    rng = np.random.default_rng([model.seed, 2 * sweep + 2, inbox.address])
    context_idx, word_idx, customers, unique_word_ids = dishes = inbox.read(_DISHES)
    if len(customers):
        context_weights, dish_weights = inbox.answers(
            _NEW_TABLE_WEIGHTS, unique_word_ids % corpus.word_buckets
        )
        new_table_weights = (
            context_weights[context_idx, 0].astype(np.float64)
            * dish_weights[word_idx, 0]
        )
        tables = sample_table_counts(
            customers, new_table_weights, model.discount, rng, model.exact_up_to
        )
        yield _TABLE_COUNTS.parcel(inbox.address, tables)
        yield from _emit_table_counts(corpus, dishes, tables)


def _emit_word_stats(inbox: Inbox) -> MessageStream:
    blocks, word_idx = inbox.read(_WORD_REQUESTS)
    (counts,) = inbox.read(_VOCABULARY)
    sweeps, *state_columns = inbox.read(_PARENT_STATE)
    by_sample = (
        column.reshape(len(sweeps), -1)[np.argsort(sweeps)].T
        for column in state_columns
    )
    yield _WORD_STATS.scatter(
        blocks,
        counts[word_idx],
        *(column.take(word_idx, axis=0) for column in by_sample)
    )


def _emit_pair_stats(samples: int, inbox: Inbox) -> MessageStream:
    blocks, dish_idx = inbox.read(_PAIR_REQUESTS)
    customers = inbox.read(_DISHES)[2]
    total_excess = (customers - inbox.read(_TABLE_COUNTS)[0].reshape(samples, -1)).sum(
        axis=0
    )
    yield _PAIR_STATS.scatter(
        blocks,
        np.append([0, 1], customers)[dish_idx],
        np.append([0, 0], total_excess)[dish_idx],
    )


def _score_block(
    corpus: _CorpusStats,
    model: PitmanYorConfig,
    all_customers: np.ndarray,
    all_tables: np.ndarray,
    inbox: Inbox,
) -> pa.Table:
    pairs = _BlockPairs(corpus, inbox)
    counts, context_tables, customers, tables = inbox.answers(
        _WORD_STATS, pairs.word_buckets
    )
    uniform_mass = (model.parent_strength + model.parent_discount * all_tables) / (
        corpus.vocabulary + 1
    )
    parent_probs = (customers - model.parent_discount * tables + uniform_mass) / (
        model.parent_strength + all_customers
    )
    backoff_mass = model.strength + model.discount * context_tables

    pair_counts, total_excess = (
        column[:, 0] for column in inbox.answers(_PAIR_STATS, pairs.buckets)
    )
    mass = pair_counts - model.discount * (pair_counts - total_excess / model.samples)
    for sample in range(model.samples):
        mass += (
            backoff_mass[pairs.context, sample]
            * parent_probs[pairs.word, sample]
            / model.samples
        )
    counts = counts[:, 0]
    bigram_log_probs = np.log10(mass / (model.strength + counts[pairs.context]))
    unigram_log_probs = np.log10(
        (counts + 0.5) / (corpus.tokens + 0.5 * (corpus.vocabulary + 1))
    )

    rows = inbox.rows()
    starts = lengths_to_offsets(pairs.lengths)[:-1]
    return pa.table(
        {
            **dict(zip(rows.column_names, rows.columns)),
            "n_tokens": pairs.lengths,
            "n_known": np.add.reduceat(
                (counts > 0)[pairs.tokens], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(starts), corpus.tokens),
            "base_score": np.add.reduceat(unigram_log_probs[pairs.tokens], starts),
            "score": np.add.reduceat(bigram_log_probs[pairs.pair_of_token], starts),
        }
    )
