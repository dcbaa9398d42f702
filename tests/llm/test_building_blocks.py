import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import hash_sums
from tableferry.llm.arrays import compress, decompress, hash_range_index, mix64
from tableferry.llm.bloom import BloomFilter, build_filter_slice
from tableferry.llm.components import connected_components
from tableferry.llm.tasks import SLICE_BYTES, map_texts, split_text_batches
from tableferry.llm.words import hash_ngrams, hash_words
from tests.helpers import create_df
from tests.llm.corpus import create_corpus_df, split_lowercase_words, generate_text


@settings(deadline=None)
@given(
    st.lists(st.text(" \t\n\x0b\x0c\r\x1c aAbéÉ", max_size=12), min_size=2, max_size=6)
)
def test_word_hashes_match_iff_words_match(texts):
    tokens = hash_words(pa.array(texts)[1:])
    expected = [split_lowercase_words(text) for text in texts[1:]]
    assert tokens.sizes.tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), tokens.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(tokens.values.tolist()))


def test_ngram_hashes_depend_on_word_order():
    hashes = hash_ngrams(hash_words(pa.array(["a b a b"])).values, 2)
    assert hashes[1] == hashes[3] != hashes[2]


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_compression_round_trip(values):
    assert decompress(compress(np.array(values, np.int64))).tolist() == values


def test_batches_are_split_by_size_at_document_boundaries():
    texts = ["a" * (SLICE_BYTES // 2)] * 4 + ["b" * 3 * SLICE_BYTES, ""]
    batches = list(split_text_batches([pa.record_batch({"text": texts})]))
    assert [batch.num_rows for batch in batches] == [2, 2, 1, 1]
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = mix64(np.arange(20_000)).reshape(2, -1)
    bloom = BloomFilter.of({1: build_filter_slice(members, 100_000)}, 2)
    slice_ids = np.ones(10_000, int)
    assert (
        bloom.may_hold(slice_ids, members).all()
        and not bloom.may_hold(slice_ids - 1, members).any()
    )
    assert bloom.may_hold(slice_ids, non_members).mean() < 0.025


def test_hash_range_sums_are_correct_with_multistage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(hash_sums, "KEYS_PER_RANGE", 50)
    monkeypatch.setattr(hash_sums, "FAN_OUT", 3)
    texts = [generate_text(seed, 100) for seed in range(12)]
    ranges = hash_sums.HashRanges(1200)
    num_ranges = ranges.count

    def build_blocks(batch):
        return ranges.blocks(hash_words(batch["text"]).values)

    def finalize_range(range_index, keys, sums):
        return pa.table(
            {
                "uses": sums[0],
                "at_home": hash_range_index(keys, num_ranges) == range_index,
            }
        )

    blocks_df = map_texts(
        create_corpus_df(spark, texts).select("text"),
        build_blocks,
        hash_sums.BLOCK_SCHEMA,
    )
    result_df = ranges.sum(blocks_df, finalize_range, "uses BIGINT, at_home BOOLEAN")
    expected = Counter(" ".join(texts).split())
    assert num_ranges == 27
    assert sorted(result_df.collect()) == sorted(
        (count, True) for count in expected.values()
    )


@pytest.mark.parametrize("nodes", [0, 300])
def test_connected_components_of_paths_stars_and_pairs(spark, nodes):
    path = random.Random(1).sample(range(nodes), nodes)
    groups = [path, range(1000, 1000 + nodes), [-1, -2]] if nodes else []
    edges = [
        *zip(path, path[1:]),
        *((group[0], n) for group in groups[1:] for n in group[1:]),
    ]
    labels = dict(
        connected_components(create_df(spark, "a BIGINT, b BIGINT", edges)).collect()
    )
    assert [len({labels[node] for node in group}) for group in groups] == [1] * len(
        groups
    )
    assert len(set(labels.values())) == len(groups)
