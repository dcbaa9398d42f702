"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

N-grams are sharded by their second-to-last word. This co-locates an n-gram with all its suffixes
down to the bigram, and with all n-grams that share its context. Each shard can therefore compute
its continuation counts and back-off weights independently, and a single join yields a token's
probability across all orders.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.llm.arrays import (
    compress,
    decompress,
    find_sorted_indices,
    mix64,
    sizes_to_offsets,
    run_starts,
    runs,
)
from tableferry.llm.bloom import BloomFilter, build_filter_slice
from tableferry.llm.tasks import (
    document_id,
    map_texts,
    settle,
    count_text_bytes,
    document_text,
)
from tableferry.llm.words import Tokens, hash_words

# The unknown token's probability is divided among this many out-of-vocabulary words.
OOV_VOCABULARY_SIZE = 10**7

MIN_SHARDS = 16
TEXT_BYTES_PER_SHARD = 4 << 20
MAX_FILTER_BITS = 1 << 28

# Maximum input partitions served by one shard replica (lane), regardless of word frequency.
PARTITIONS_PER_LANE = 16

# Log probabilities are summed in fixed point with this unit, so the sum is order-independent.
_LOG_UNIT = 2.0**-24

_BLANK, _START, _END, _UNKNOWN, _FIRST_WORD = range(5)

_COUNTS_SCHEMA = "shard BIGINT, grams BINARY, counts BINARY"
_SHARD_SCHEMA = f"{_COUNTS_SCHEMA}, spectra ARRAY<BIGINT>, bigrams BINARY, words ARRAY<BIGINT>, contexts ARRAY<BIGINT>"
_REQUEST_SCHEMA = (
    "shard BIGINT, grams BINARY, doc_ids ARRAY<BIGINT>, sizes BINARY, known_logs BINARY"
)


class _Vocabulary:
    """Maps words to ids in descending frequency order, starting after the special tokens."""

    def __init__(self, ranked_hashes: np.ndarray):
        sort_indices = np.argsort(ranked_hashes)
        self._hashes = ranked_hashes[sort_indices]
        self._ids = np.append(sort_indices + _FIRST_WORD, _UNKNOWN)
        self.size = len(sort_indices) + _FIRST_WORD

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's n-gram as a column of word ids, and the index of its text."""
        words = hash_words(texts)
        hashes = words.values
        ids = self._ids[find_sorted_indices(self._hashes, hashes)]
        is_repeated = (hashes == np.roll(hashes, 1)) & (hashes == np.roll(hashes, 2))
        ids[is_repeated & (words.places() >= 2)] = _UNKNOWN
        tokens = Tokens(ids, words.offsets).prepend(_START, order - 1).append(_END)
        ends = np.flatnonzero(tokens.values != _START)
        grams = np.stack([tokens.values[ends - lag] for lag in reversed(range(order))])
        return grams, tokens.texts()[ends]


class _NgramLevel(NamedTuple):
    """A shard's n-grams of a single order, stored as sorted keys.

    A context key packs its first word with the index of its remaining words in the level below.
    An n-gram key packs its last word with the index of its context.
    """

    contexts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


class _SharedModelState(NamedTuple):
    """State broadcast to all tasks. Its size is bounded by ``max_words`` and ``MAX_FILTER_BITS``."""

    vocabulary: _Vocabulary
    unigrams: np.ndarray
    discounts: list[np.ndarray]
    bigrams: BloomFilter


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``shards`` has one row of compressed n-gram counts per shard."""

    order: int
    shards: DataFrame
    shard_count: int
    shared: Broadcast

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``log10_probability`` and ``perplexity`` for each id.

        A text's tokens are its words plus an end token; a null or empty text has only the end
        token. Rows that share an id, including null, are scored together. Other columns are ignored.

        Each shard is joined with the n-grams routed to it. Shards are replicated once per group of
        input partitions, so that a very frequent word does not skew the work onto one task.
        """
        documents = documents.select(document_id(), document_text())
        order = self.order
        shard_count = self.shard_count
        shared = self.shared
        num_replicas = max(
            1, math.ceil(documents.rdd.getNumPartitions() / PARTITIONS_PER_LANE)
        )
        requests = map_texts(
            documents,
            lambda batch: _build_lookup_requests(
                batch, shared.value, order, shard_count
            ),
            _REQUEST_SCHEMA,
        ).withColumn("lane", F.spark_partition_id() % num_replicas)
        replicas = self.shards.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        partial_scores = (
            replicas.unionByName(requests, allowMissingColumns=True)
            .repartition(shard_count * num_replicas, "shard", "lane")
            .sortWithinPartitions("shard", "lane", F.col("counts").isNull())
            .mapInArrow(
                lambda batches: _process_lookup_requests(batches, shared.value, order),
                "doc_id BIGINT, n_tokens BIGINT, logs BIGINT",
            )
        )
        log_prob = (F.sum("logs") * _LOG_UNIT).alias("log10_probability")
        scored = partial_scores.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"), log_prob
        )
        return scored.withColumn(
            "perplexity", F.expr("pow(10, -log10_probability / n_tokens)")
        )


def train_kneser_ney(
    documents: DataFrame,
    *,
    order: int = 3,
    max_words: int = 500_000,
    min_word_count: int = 2,
) -> KneserNeyModel:
    """Train a model on each row's full ``text``, lowercasing ASCII and treating null as empty.

    The vocabulary is the ``max_words`` most frequent words that occur at least ``min_word_count``
    times, with ties broken by hash. All other words map to the unknown token. So do the third and
    later consecutive occurrences of a word, since perplexity would not otherwise penalize such
    repetition. Duplicate rows are all counted. With empty input, all words are unknown and equally
    likely.
    """
    if order < 2 or not 0 < max_words < 2**30:
        raise OptionError(
            "order must be at least 2, and max_words from 1 to about a billion"
        )
    documents = documents.select(document_text())
    sc = documents.sparkSession.sparkContext
    vocabulary = _build_vocabulary(documents, max_words, min_word_count)
    broadcast_vocabulary = sc.broadcast(vocabulary)
    shard_count = max(MIN_SHARDS, count_text_bytes(documents) // TEXT_BYTES_PER_SHARD)

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, _ = broadcast_vocabulary.value.ngrams(batch["text"], order)
        return pa.RecordBatch.from_pylist(
            [
                _build_count_row(
                    shard,
                    *_sum_ngram_counts(
                        grams[:, indices], np.ones(len(indices), np.int64)
                    ),
                )
                for shard, indices in _group_by_shard(grams, shard_count)
            ]
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        return _build_shard(partial_counts, order, MAX_FILTER_BITS // shard_count)

    shards = (
        map_texts(documents, count_ngrams, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, _SHARD_SCHEMA)
    )
    shards = settle(shards)
    summaries = shards.select("shard", "spectra", "bigrams").collect()
    count_of_counts = sum(
        (np.array(row.spectra) for row in summaries), np.zeros(4 * (order - 1))
    )
    shared = _SharedModelState(
        vocabulary,
        _unigram_probabilities(shards, vocabulary.size),
        [
            _estimate_discounts(histogram)
            for histogram in count_of_counts.reshape(-1, 4)
        ],
        BloomFilter.of({row.shard: row.bigrams for row in summaries}, shard_count),
    )
    counts = shards.select("shard", "grams", "counts")
    return KneserNeyModel(order, counts, shard_count, sc.broadcast(shared))


def _build_vocabulary(
    documents: DataFrame, max_words: int, min_count: int
) -> _Vocabulary:
    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = np.unique(hash_words(batch["text"]).values, return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "uses": counts})

    word_counts = map_texts(documents, count_words, "word BIGINT, uses BIGINT")
    word_counts = word_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    ranked_words = word_counts.where(F.col("uses") >= min_count).orderBy(
        F.desc("uses"), "word"
    )
    return _Vocabulary(
        ranked_words.limit(max_words).toArrow()["word"].to_numpy().view(np.uint64)
    )


def _key(index: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Pack an index and a word id into one key. Index -1 (not found) gives a key with no match."""
    return (index << 32) | word


def _group_by_shard(
    grams: np.ndarray, shard_count: int
) -> Iterator[tuple[int, np.ndarray]]:
    shard_ids = grams[-2] % shard_count
    sort_indices = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_count)), kind="stable"
    )
    for shard, span in runs(shard_ids[sort_indices]):
        yield shard, sort_indices[span]


def _sum_ngram_counts(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.lexsort(grams)
    grams = grams[:, sort_indices]
    starts = np.flatnonzero(np.diff(grams, prepend=-1).any(axis=0))
    return grams[:, starts], np.add.reduceat(counts[sort_indices], starts)


def _build_count_row(shard: int, grams: np.ndarray, counts: np.ndarray) -> dict:
    return {"shard": shard, "grams": compress(grams), "counts": compress(counts)}


def _levels(grams: np.ndarray, counts: np.ndarray) -> list[_NgramLevel]:
    """Build a level for each order from 2 upwards, given the distinct highest-order n-grams.

    Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    """
    contexts = []
    keys = []
    context_indices = np.zeros(len(counts), np.int64)
    for word in grams[-2::-1]:
        unique_keys, context_indices = np.unique(
            _key(context_indices, word), return_inverse=True
        )
        contexts.append(unique_keys)
        keys.append(_key(context_indices, grams[-1]))
    gram_indices = np.argsort(keys[-1])
    levels = [
        _NgramLevel(contexts.pop(), keys.pop()[gram_indices], counts[gram_indices])
    ]
    while keys:
        unique_keys, first_indices, continuation_counts = np.unique(
            keys.pop()[gram_indices], return_index=True, return_counts=True
        )
        gram_indices = gram_indices[first_indices]
        levels.insert(0, _NgramLevel(contexts.pop(), unique_keys, continuation_counts))
    return levels


def _build_shard(
    partial_counts: pa.Table, order: int, max_filter_bits: int
) -> pa.Table:
    """Merge a shard's partial counts and add the statistics that are aggregated across shards."""
    parts = partial_counts.to_pylist()
    grams, counts = _sum_ngram_counts(
        np.concatenate(
            [decompress(part["grams"]).reshape(order, -1) for part in parts], axis=1
        ),
        np.concatenate([decompress(part["counts"]) for part in parts]),
    )
    bigrams = np.unique(_key(grams[-2], grams[-1]))
    words, context_counts = np.unique(bigrams & 0xFFFFFFFF, return_counts=True)
    summary = {
        "spectra": np.concatenate(
            [_count_of_counts(level.counts) for level in _levels(grams, counts)]
        ),
        "bigrams": build_filter_slice(
            mix64(bigrams), min(10 * len(bigrams), max_filter_bits)
        ),
        "words": words,
        "contexts": context_counts,
    }
    return pa.Table.from_pylist(
        [_build_count_row(parts[0]["shard"], grams, counts) | summary]
    )


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with counts of 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+, using half the count if data is too sparse."""
    counts = np.arange(1, 4)
    if count_of_counts.all():
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = (
            counts - (counts + 1) * ratio * count_of_counts[1:] / count_of_counts[:-1]
        )
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.append(0, counts / 2)


def _unigram_probabilities(shards: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Interpolate each word's continuation probability with the uniform distribution."""
    word_stats = shards.select(F.inline(F.arrays_zip("words", "contexts")))
    word_stats = (
        word_stats.groupBy("words").agg(F.sum("contexts").alias("contexts")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[word_stats["words"].to_numpy()] = word_stats["contexts"].to_numpy()
    discounted = (
        counts - _estimate_discounts(_count_of_counts(counts))[np.minimum(counts, 3)]
    )
    discounted_probs = discounted / max(counts.sum(), 1)
    probabilities = discounted_probs + (1 - discounted_probs.sum()) / (
        vocabulary_size - _END
    )
    # This makes a lookup of the blank token return only the back-off weights of its context.
    probabilities[_BLANK] = 1
    return probabilities


def _to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _LOG_UNIT).astype(np.int64)


def _build_lookup_requests(
    batch: pa.RecordBatch, shared: _SharedModelState, order: int, shard_count: int
) -> pa.RecordBatch:
    """Group a batch's n-grams by shard, masking words that cannot match to reduce shuffle size.

    No stored n-gram contains a bigram unseen in training. If the last bigram is unseen, the token's
    probability is its unigram probability, available locally, times the shard's back-off weights.
    """
    grams, text_indices = shared.vocabulary.ngrams(batch["text"], order)
    seen = shared.bigrams.may_hold(
        grams[-2] % shard_count, mix64(_key(grams[-2], grams[-1]))
    )
    local_probs = np.where(seen, 1, shared.unigrams[grams[-1]])
    local_log_probs = _to_log_units(
        local_probs / np.where(grams[-1] == _UNKNOWN, OOV_VOCABULARY_SIZE, 1)
    )
    grams[-1, ~seen] = _BLANK
    for lag in range(1, order - 1):
        grams[: -1 - lag, ~np.roll(seen, lag) & (grams[-1 - lag] != _START)] = _BLANK
    requests = []
    for shard, indices in _group_by_shard(grams, shard_count):
        starts = run_starts(text_indices[indices])
        ids = batch["doc_id"].take(text_indices[indices][starts])
        request = {
            "shard": [shard],
            "grams": [compress(grams[:, indices])],
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "sizes": [compress(np.diff(starts, append=len(indices)))],
            "known_logs": [
                compress(-np.add.reduceat(local_log_probs[indices], starts))
            ],
        }
        requests.append(pa.record_batch(request))
    return pa.concat_batches(requests)


class _ShardModel:
    """A shard's discounted n-gram probabilities and the back-off weights of their contexts."""

    def __init__(self, levels: list[_NgramLevel], shared: _SharedModelState):
        self._unigrams, self._levels = shared.unigrams, []
        for level, discounts in zip(levels, shared.discounts):
            contexts = level.grams >> 32
            gram_discounts = discounts[np.minimum(level.counts, 3)]
            totals = np.bincount(contexts, level.counts)
            # The appended entries are the defaults for n-grams and contexts that are not found.
            discounted_probs = np.append(
                (level.counts - gram_discounts) / totals[contexts], 0
            )
            backoff_weights = np.append(
                np.bincount(contexts, gram_discounts) / totals, 1
            )
            self._levels.append((level, discounted_probs, backoff_weights))

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        result = self._unigrams[grams[-1]]
        contexts = np.zeros(grams.shape[1], np.int64)
        for word, (level, discounted_probs, backoff_weights) in zip(
            grams[-2::-1], self._levels
        ):
            contexts = find_sorted_indices(level.contexts, _key(contexts, word))
            probs = discounted_probs[
                find_sorted_indices(level.grams, _key(contexts, grams[-1]))
            ]
            result = probs + backoff_weights[contexts] * result
        return result


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], shared: _SharedModelState, order: int
) -> Iterator[pa.RecordBatch]:
    """Score requests with a streaming merge join. Each shard's counts must precede its requests."""
    models, empty_model = {}, _ShardModel([], shared)
    for batch in batches:
        for row_index in range(batch.num_rows):
            row = {name: batch[name][row_index] for name in batch.schema.names}
            shard = row["shard"].as_py()
            grams = decompress(row["grams"].as_py()).reshape(order, -1)
            if row["counts"].is_valid:
                models = {
                    shard: _ShardModel(
                        _levels(grams, decompress(row["counts"].as_py())), shared
                    )
                }
                continue
            ids = row["doc_ids"].values
            sizes = decompress(row["sizes"].as_py())
            log_probs = _to_log_units(
                models.get(shard, empty_model).probabilities(grams)
            )
            log_probs = np.add.reduceat(
                log_probs, sizes_to_offsets(sizes)[:-1]
            ) - decompress(row["known_logs"].as_py())
            yield pa.record_batch({"doc_id": ids, "n_tokens": sizes, "logs": log_probs})
