"""A language model backed by a log-frequency Bloom filter (Talbot and Osborne, 2007).

Training counts all n-grams exactly, quantises each count to a logarithmic level, and inserts the
n-gram into a Bloom filter once for each level up to its own. Scoring probes successive levels
until the first miss, so it needs neither a shuffle nor the stored n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tableferry.errors import OptionError
from tableferry.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    find_sorted_indices,
    flatten_string_bytes,
    hash_range_index,
    mix64,
    sizes_to_offsets,
    run_starts,
    runs,
)
from tableferry.llm.bloom import BloomFilter, build_filter_slice
from tableferry.llm.hash_sums import BLOCK_SCHEMA, HashRanges
from tableferry.llm.tasks import (
    document_id,
    map_texts,
    settle,
    count_text_bytes,
    document_text,
)
from tableferry.llm.words import Tokens, hash_ngrams, hash_words

# Each executor memory-maps one copy of the filter, but every worker loads its own token counts.
MAX_FILTER_BYTES = 8 << 30
MAX_BROADCAST_TOKENS = 10_000_000

# The start and end markers contain a space, so they cannot be confused with a word.
_START = xxh3_64_intdigest(b" start")
_END = xxh3_64_intdigest(b" end")

# The low three bits of an n-gram key store its order minus one.
_ORDER_BITS = 3
_BYTES_PER_WORD = 6

_SLICE_SCHEMA = "slice BIGINT, bits BINARY, words BINARY, counts BINARY, tokens BIGINT"
_REQUEST_SCHEMA = "slice BIGINT, bundle BIGINT, keys BINARY"
_RESPONSE_SCHEMA = "slice BIGINT, bundle BIGINT, levels BINARY, exact BINARY"
_SCORE_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)

# Maps n-gram keys to their quantisation levels and, for unigrams, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BloomOptions:
    """Options for n-gram storage and interpolation.

    ``weights`` and ``min_counts`` have one entry per order starting at 2, so their length sets the
    model order. Each weight is that order's share of the probability when its context is known
    (Jelinek-Mercer interpolation). N-grams below their minimum count are pruned and scored as
    unseen; by default none are pruned. Counts within a factor of ``base`` share a quantisation
    level. Ten bits per entry give a false positive rate of about 1 in 60.
    """

    weights: Sequence[float] = (0.3, 0.2)
    min_counts: Sequence[int] = (1, 1)
    base: float = 2.0
    bits_per_entry: int = 10

    def __post_init__(self):
        if len(self.min_counts) != len(self.weights) or self.order > 1 << _ORDER_BITS:
            raise OptionError(
                "give a weight and a minimum count for each order from 2, up to 8"
            )
        if not all(0 <= weight < 1 for weight in self.weights):
            raise OptionError("weights must be at least 0 and below 1")
        if self.base <= 1 or self.bits_per_entry < 1:
            raise OptionError("base must exceed 1, and an entry needs at least one bit")

    @property
    def order(self) -> int:
        return len(self.weights) + 1

    def level_starts(self) -> np.ndarray:
        """Return the minimum count for each level. Level 0 is reserved for unseen n-grams."""
        powers = self.base ** np.arange(math.log(2**60, self.base))
        return np.unique(np.ceil([0, *powers])).astype(np.int64)

    def level_type(self) -> np.dtype:
        """Return the smallest integer dtype that can represent every level."""
        return np.min_scalar_type(len(self.level_starts()))


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained Bloom filter language model. ``slices`` has one row per n-gram hash range."""

    slices: DataFrame
    slice_count: int
    filter_bytes: int
    train_tokens: int
    distinct_tokens: int
    options: BloomOptions

    def score(
        self, documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` is a baseline
        from exact unigram counts with add-one smoothing, and ``n_known`` counts tokens seen in
        training. Null text is treated as empty and has only an end token. IDs are passed through,
        so they may be null or duplicated. Other columns are ignored. Empty input returns no rows.

        The model is broadcast if it fits within ``max_filter_bytes`` and ``MAX_BROADCAST_TOKENS``
        distinct tokens. Otherwise it stays partitioned and the n-grams are shuffled to its slices.
        The scores are identical, but the shuffle is a few times the size of the corpus.
        """
        documents = documents.select(document_id(), document_text())
        scorer = _Scorer(self.options, self.train_tokens + self.distinct_tokens + 1)
        if (
            self.filter_bytes > max_filter_bytes
            or self.distinct_tokens > MAX_BROADCAST_TOKENS
        ):
            return self._score_at_slices(documents, scorer)
        spark = documents.sparkSession
        slice_count = self.slice_count
        filter_slices = self.slices.select("slice", "bits").toLocalIterator(
            prefetchPartitions=True
        )
        bloom = BloomFilter.broadcast(spark, filter_slices, slice_count)
        unigrams = self.slices.select("slice", "words", "counts").toArrow()
        counts_bc = spark.sparkContext.broadcast(
            _NgramCounts(bloom, unigrams, slice_count, self.options)
        )
        return map_texts(
            documents,
            lambda batch: scorer(batch, counts_bc.value.look_up),
            _SCORE_SCHEMA,
        )

    def _score_at_slices(self, documents: DataFrame, scorer: _Scorer) -> DataFrame:
        """Score documents in small bundles, shuffling their distinct n-grams to the model slices.

        Each slice receives at most one request row per bundle, so frequent n-grams cause no skew.
        Responses preserve request order, so the keys do not have to be shuffled back.
        """
        options = self.options
        slice_count = self.slice_count

        def assign_bundle_id(batch: pa.RecordBatch) -> pa.RecordBatch:
            bundle_ids = pa.repeat(batch["row"][0], batch.num_rows)
            return batch.drop_columns("row").append_column("bundle", bundle_ids)

        def build_requests(bundle: pa.Table) -> pa.Table:
            return _build_lookup_requests(bundle, options.order, slice_count)

        def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            look_up = _build_response_lookup(
                _distinct_keys(bundle, options.order), responses, options
            )
            return pa.table(scorer(pa.concat_batches(bundle.to_batches()), look_up))

        with_row_ids = documents.withColumn("row", F.monotonically_increasing_id())
        bundled = settle(
            map_texts(
                with_row_ids,
                assign_bundle_id,
                "doc_id BIGINT, text STRING, bundle BIGINT",
            )
        )
        requests = bundled.groupBy("bundle").applyInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        responses = (
            self.slices.unionByName(requests, allowMissingColumns=True)
            .repartition("slice")
            .sortWithinPartitions("slice", F.asc_nulls_first("bundle"))
            .mapInArrow(
                lambda batches: _process_lookup_requests(batches, options),
                _RESPONSE_SCHEMA,
            )
        )
        cogrouped = bundled.groupBy("bundle").cogroup(responses.groupBy("bundle"))
        return cogrouped.applyInArrow(score_bundle, _SCORE_SCHEMA)


def train_bloom_model(
    documents: DataFrame, options: BloomOptions = BloomOptions()
) -> BloomLanguageModel:
    """Count the n-grams of each full ``text`` and store them in a log-frequency Bloom filter.

    Each text is tokenized into words, with A to Z lowercased, plus an end token. Null text is
    treated as empty. Rows are not deduplicated. A model trained on no rows scores every text as 0.
    """
    documents = documents.select(document_text())
    level_starts = options.level_starts()
    min_counts = np.array([1, *options.min_counts])
    start_key = _ngram_keys(np.array([_START], np.uint64), 1)[0]
    ranges = HashRanges(
        count_text_bytes(documents) // _BYTES_PER_WORD * max(1, options.order - 1)
    )

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, _ = _all_ngram_keys(_tokenize(batch["text"]), options.order)
        return ranges.blocks(keys)

    def build_slice(slice_id: int, keys: np.ndarray, sums: np.ndarray) -> pa.Table:
        counts, orders = sums[0], _extract_orders(keys)
        levels = np.searchsorted(level_starts, counts, "right") - 1
        levels[counts < min_counts[orders - 1]] = 0
        entries = np.concatenate(
            [
                _hash_filter_entries(keys[levels >= level], level)
                for level in range(1, levels.max() + 2)
            ]
        )
        is_token = (orders == 1) & (keys != start_key)
        slice_row = {
            "slice": slice_id,
            "bits": build_filter_slice(entries, len(entries) * options.bits_per_entry),
            "words": keys[is_token].tobytes(),
            "counts": counts[is_token].tobytes(),
            "tokens": int(counts[is_token].sum()),
        }
        return pa.Table.from_pylist([slice_row])

    slices = settle(
        ranges.sum(
            map_texts(documents, count_ngrams, BLOCK_SCHEMA), build_slice, _SLICE_SCHEMA
        )
    )
    totals = slices.agg(
        F.sum(F.length("bits")), F.sum(F.length("words")), F.sum("tokens")
    ).first()
    filter_bytes, word_bytes, train_tokens = (total or 0 for total in totals)
    return BloomLanguageModel(
        slices, ranges.count, filter_bytes, train_tokens, word_bytes // 8, options
    )


def _tokenize(texts: pa.Array) -> Tokens:
    return hash_words(texts).prepend(_START).append(_END)


def _ngram_keys(hashes: np.ndarray, order: int) -> np.ndarray:
    return (hash_ngrams(hashes, order) >> _ORDER_BITS << _ORDER_BITS) | (order - 1)


def _extract_orders(keys: np.ndarray) -> np.ndarray:
    return (keys % (1 << _ORDER_BITS)).astype(np.int64) + 1


def _all_ngram_keys(tokens: Tokens, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all n-grams up to ``order`` and the index of each one's source text."""
    positions = tokens.places()
    text_indices = tokens.texts()
    valid_masks = {n: positions >= n - 1 for n in range(1, order + 1)}
    keys = [_ngram_keys(tokens.values, n)[mask] for n, mask in valid_masks.items()]
    return np.concatenate(keys), np.concatenate(
        [text_indices[mask] for mask in valid_masks.values()]
    )


def _hash_filter_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64))


class _NgramCounts:
    """The filter and unigram counts for a whole model, or for one slice if ``slice_count`` is 1."""

    def __init__(
        self,
        bloom: BloomFilter,
        slices: pa.Table,
        slice_count: int,
        options: BloomOptions,
    ):
        self._filter = bloom
        self._count = slice_count
        self._top_level = len(options.level_starts()) - 2
        words, counts = (
            slices.sort_by("slice")[column].to_pylist()
            for column in ("words", "counts")
        )
        self._words = np.frombuffer(b"".join(words), np.uint64)
        # Append a zero count for out-of-vocabulary tokens, which map to index -1.
        self._counts = np.frombuffer(b"".join([*counts, bytes(8)]), np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slice_ids = hash_range_index(keys, self._count)
        levels, exact_counts = np.zeros((2, len(keys)), np.int64)
        active = np.arange(len(keys))
        for level in range(1, self._top_level + 1):
            active = active[
                self._filter.may_hold(
                    slice_ids[active], _hash_filter_entries(keys[active], level)
                )
            ]
            if not len(active):
                break
            levels[active] = level
        is_unigram = _extract_orders(keys) == 1
        exact_counts[is_unigram] = self._counts[
            find_sorted_indices(self._words, keys[is_unigram])
        ]
        return levels, exact_counts


def _distinct_keys(bundle: pa.Table, order: int) -> np.ndarray:
    keys, _ = _all_ngram_keys(_tokenize(bundle["text"].combine_chunks()), order)
    keys.sort()
    return keys[run_starts(keys)]


def _build_lookup_requests(bundle: pa.Table, order: int, slice_count: int) -> pa.Table:
    keys = _distinct_keys(bundle, order)
    slice_ids = hash_range_index(keys, slice_count)
    starts = run_starts(slice_ids)
    return pa.table(
        {
            "slice": slice_ids[starts],
            "bundle": pa.repeat(bundle["bundle"][0], len(starts)),
            "keys": to_binary_array(keys, np.append(starts, len(keys))),
        }
    )


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch], options: BloomOptions
) -> Iterator[pa.RecordBatch]:
    """Merge-join slices with a stream of requests. Each slice row must sort before its requests."""
    loaded_slice_id = None
    counts = None
    level_type = options.level_type()
    for batch in batches:
        for slice_id, span in runs(batch["slice"].to_numpy()):
            rows = batch[span]
            slice_rows = rows[: rows["bundle"].null_count]
            requests = rows[rows["bundle"].null_count :]
            if slice_id != loaded_slice_id:
                bloom = BloomFilter.of(
                    dict(enumerate(slice_rows["bits"].to_pylist())), 1
                )
                loaded_slice_id = slice_id
                counts = _NgramCounts(bloom, pa.table(slice_rows), 1, options)
            if requests.num_rows:
                key_bytes, byte_offsets = flatten_string_bytes(requests["keys"])
                keys = key_bytes.view(np.uint64)
                key_offsets = byte_offsets // 8
                (levels, exact_counts), is_unigram = (
                    counts.look_up(keys),
                    _extract_orders(keys) == 1,
                )
                yield pa.record_batch(
                    {
                        "slice": requests["slice"],
                        "bundle": requests["bundle"],
                        "levels": to_binary_array(
                            levels.astype(level_type), key_offsets
                        ),
                        "exact": to_binary_array(
                            exact_counts[is_unigram],
                            sizes_to_offsets(is_unigram)[key_offsets],
                        ),
                    }
                )


def _build_response_lookup(
    keys: np.ndarray, responses: pa.Table, options: BloomOptions
) -> Lookup:
    """Build a lookup function by aligning a bundle's responses with its sorted request keys."""
    responses = responses.sort_by("slice")
    levels = np.frombuffer(
        b"".join(responses["levels"].to_pylist()), options.level_type()
    )
    exact_counts = np.zeros(len(keys), np.int64)
    exact_counts[_extract_orders(keys) == 1] = np.frombuffer(
        b"".join(responses["exact"].to_pylist()), np.int64
    )

    def look_up(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(keys, query_keys)
        return levels[indices], exact_counts[indices]

    return look_up


class _Scorer:
    """Converts a batch's quantised n-gram counts into smoothed probabilities."""

    def __init__(self, options: BloomOptions, smoothed_total: int):
        level_starts = options.level_starts()
        self._typical_counts = (level_starts[:-1] + level_starts[1:] - 1) / 2
        self._weights = options.weights
        self._total = smoothed_total

    def __call__(self, batch: pa.RecordBatch, look_up: Lookup) -> pa.RecordBatch:
        tokens = _tokenize(batch["text"])
        positions = tokens.places()

        def get_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            levels, exact_counts = look_up(unique_keys)
            return self._typical_counts[levels][inverse], exact_counts[inverse]

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                np.where(positions > 0, values, 0), tokens.offsets[:-1]
            )

        counts, exact_counts = get_counts(_ngram_keys(tokens.values, 1))
        probability = np.minimum((counts + 1) / self._total, 1)
        for order, weight in enumerate(self._weights, 2):
            context_counts = np.where(positions >= order - 1, np.roll(counts, 1), 0)
            # Cap each n-gram's count at its subsequence counts to reduce probes and false positives.
            counts = np.minimum(counts, context_counts)
            is_candidate = counts > 0
            probed_counts, _ = get_counts(
                _ngram_keys(tokens.values, order)[is_candidate]
            )
            counts[is_candidate] = np.minimum(counts[is_candidate], probed_counts)
            interpolated = (
                weight * counts / np.maximum(context_counts, 1)
                + (1 - weight) * probability
            )
            probability = np.where(context_counts > 0, interpolated, probability)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.sizes - 1,
                "n_known": sum_by_document(exact_counts > 0),
                "base_score": sum_by_document(
                    np.log10((exact_counts + 1) / self._total)
                ),
                "score": sum_by_document(np.log10(probability)),
            }
        )
