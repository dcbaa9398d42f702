import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tableferry.errors import OptionError
from tableferry.llm import BloomOptions, bloom_lm, hash_sums, queries, train_bloom_model
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    split_lowercase_words,
    generate_text,
    read_documents,
)


def tokens(text):
    return ["< start", *split_lowercase_words(text), "< end"]


class ReferenceModel:
    def __init__(self, texts):
        self.counts = Counter(
            tuple(doc_tokens[start : start + order])
            for doc_tokens in map(tokens, texts)
            for order in (1, 2, 3)
            for start in range(len(doc_tokens) - order + 1)
        )
        token_counts = Counter(token for text in texts for token in tokens(text)[1:])
        self.train_tokens = token_counts.total()
        self.total = token_counts.total() + len(token_counts) + 1

    def quantised(self, ngram):
        count = self.counts[tuple(ngram)]
        if not count:
            return 0
        return (3 * 2 ** (count.bit_length() - 1) - 1) / 2

    def figures(self, text):
        doc_tokens, score = tokens(text), 0
        for i in range(1, len(doc_tokens)):
            probability = (self.quantised([doc_tokens[i]]) + 1) / self.total
            for context_len, weight in ((1, 0.3), (2, 0.2)):
                if context_len <= i and (
                    context_count := self.quantised(doc_tokens[i - context_len : i])
                ):
                    conditional_prob = (
                        self.quantised(doc_tokens[i - context_len : i + 1])
                        / context_count
                    )
                    probability = weight * conditional_prob + (1 - weight) * probability
            score += math.log10(probability)
        counts = [self.counts[(token,)] for token in doc_tokens[1:]]
        base_score = sum(math.log10((count + 1) / self.total) for count in counts)
        return len(counts), sum(map(bool, counts)), base_score, score


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), round(row[3], 3)))


@pytest.mark.parametrize("max_filter_bytes", [1 << 30, 0], ids=["broadcast", "joined"])
def test_large_filter_matches_reference_model_on_edge_cases(spark, max_filter_bytes):
    train_texts = [row.text for row in EDGE_CASE_DOCUMENTS[:-3]]
    model = train_bloom_model(
        create_corpus_df(spark, train_texts), BloomOptions(bits_per_entry=3000)
    )
    actual = sort_rows(
        model.score(
            create_corpus_df(spark, EDGE_CASE_DOCUMENTS), max_filter_bytes
        ).collect()
    )
    reference = ReferenceModel(train_texts)
    expected = sort_rows(
        (row.doc_id, *reference.figures(row.text)) for row in EDGE_CASE_DOCUMENTS
    )
    assert actual == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("max_filter_bytes", [1 << 30, 0], ids=["broadcast", "joined"])
def test_trigram_seen_once_scores_higher_than_unseen_trigram(spark, max_filter_bytes):
    train_texts = ["a b c", "d b e"]
    texts = ["a b c", "a b e"]
    model = train_bloom_model(
        create_corpus_df(spark, train_texts), BloomOptions(bits_per_entry=3000)
    )
    seen, unseen = sorted(
        model.score(create_corpus_df(spark, texts), max_filter_bytes).collect()
    )
    # Both texts have the same unigram and bigram frequencies.
    assert seen.score > unseen.score + 0.1
    assert seen.score == pytest.approx(
        ReferenceModel(train_texts).figures(texts[0])[-1]
    )


def test_default_filter_scores_depend_on_word_order_but_not_lookup_strategy(spark):
    phrase = " ".join(f"p{n}" for n in range(30))
    model = train_bloom_model(
        create_corpus_df(spark, [f"{generate_text(n, 200)} {phrase}" for n in range(8)])
    )
    corpus_df = create_corpus_df(
        spark, [phrase, " ".join(reversed(phrase.split())), generate_text(99, 3000)]
    )
    scores = sorted(model.score(corpus_df).collect())
    assert scores[0].score > scores[1].score + 30
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert sorted(model.score(corpus_df, max_filter_bytes=0).collect()) == scores


def test_join_matches_broadcast_with_many_batches_and_filter_slices(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(hash_sums, "KEYS_PER_RANGE", 1)
    model = train_bloom_model(create_corpus_df(spark, [generate_text(1, 12)] * 8))
    assert 1 < model.slices.count() < model.slice_count
    # Each bundle is one Arrow batch, so small batches spread a slice's lookups across many of them.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    corpus_df = create_corpus_df(
        spark, [*[generate_text(1, 12)] * 20, *EDGE_CASE_DOCUMENTS]
    )
    assert to_multiset(model.score(corpus_df, max_filter_bytes=0)) == to_multiset(
        model.score(corpus_df)
    )


def test_ngram_lookups_are_deduplicated_within_batch():
    def build_requests(num_copies):
        batch = pa.table(
            {"text": ["so it goes " * 50] * num_copies, "bundle": [0] * num_copies}
        )
        return bloom_lm._build_lookup_requests(batch, order=3, slice_count=4)

    assert build_requests(200) == build_requests(1)


@pytest.mark.parametrize("max_filter_bytes", [1 << 30, -1], ids=["broadcast", "joined"])
def test_handles_empty_input(spark, max_filter_bytes):
    model = train_bloom_model(create_corpus_df(spark, []))
    scored_df = model.score(create_corpus_df(spark, ["two words"]), max_filter_bytes)
    assert scored_df.collect() == [(0, 3, 0, 0.0, 0.0)]
    assert model.score(create_corpus_df(spark, []), max_filter_bytes).collect() == []


def test_requires_minimum_count_for_each_ngram_order():
    with pytest.raises(OptionError):
        BloomOptions(weights=[0.5])


def test_job_fits_training_split_and_beats_baseline_on_holdout(spark, small_dir):
    documents = read_documents(small_dir)
    holdout_mask = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in documents]
    reference = ReferenceModel(
        [row.text for row, held_out in zip(documents, holdout_mask) if not held_out]
    )
    actual = sorted(queries.lm_scores(spark, small_dir).collect())
    for row, held_out, result in zip(documents, holdout_mask, actual, strict=True):
        n_tokens, n_known, base_score, score = reference.figures(row.text)
        assert result[:5] == (
            row.doc_id,
            held_out,
            n_tokens,
            n_known,
            reference.train_tokens,
        )
        assert result.base_score == pytest.approx(base_score)
        assert result.score == pytest.approx(score, rel=0.05, abs=4)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
