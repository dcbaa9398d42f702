import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tableferry.llm import (
    kneser_ney,
    queries,
    train_kneser_ney,
    train_quality_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    split_lowercase_words,
    generate_text,
)

START = "< start"
END = "< end"
UNKNOWN = "< unknown"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        word_counts = Counter(
            word for text in texts for word in split_lowercase_words(text)
        )
        self.order = order
        self.known = {word for word, count in word_counts.items() if count > 1}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.discounts = {}
        self.followers = defaultdict(dict)
        for length in range(order, 0, -1):
            self.discounts[length] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(next_counts.values()),
                sum(self.taken(context, n) for n in next_counts.values()),
            )
            for context, next_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def taken(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def ngrams(self, text):
        words = split_lowercase_words(text)
        words = [
            (
                word
                if word in self.known and words[max(n - 2, 0) : n] != [word] * 2
                else UNKNOWN
            )
            for n, word in enumerate(words)
        ]
        padded = [*[START] * (self.order - 1), *words, END]
        return [tuple(padded[n : n + self.order]) for n in range(len(words) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.known) + 2)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        (total, backoff_mass), count = self.totals[context], self.followers[
            context
        ].get(ngram[-1], 0)
        return (
            count - self.taken(context, count) + backoff_mass * lower_order_prob
        ) / total

    def log10(self, text):
        ngrams = self.ngrams(text)
        return sum(
            math.log10(self.probability(ngram)) - 7 * (ngram[-1] == UNKNOWN)
            for ngram in ngrams
        )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_sharded_scores_match_reference_model_on_edge_cases(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "PARTITIONS_PER_LANE", 1)
    training_texts = [
        None,
        "",
        *(generate_text(seed % 25, 150 - seed) for seed in range(40)),
    ]
    reference = ReferenceKneserNey(training_texts, order)
    context = reference.ngrams(training_texts[5])[9][:-1]
    vocabulary = [*reference.known, END, UNKNOWN]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = train_kneser_ney(create_corpus_df(spark, training_texts), order=order)
    results = model.score(create_corpus_df(spark, EDGE_CASE_DOCUMENTS)).collect()
    assert Counter(row.doc_id for row in results) == {
        row.doc_id: 1 for row in EDGE_CASE_DOCUMENTS
    }
    for result in results:
        texts = [row.text for row in EDGE_CASE_DOCUMENTS if row.doc_id == result.doc_id]
        n_tokens = sum(len(reference.ngrams(text)) for text in texts)
        log_prob = sum(map(reference.log10, texts))
        assert result[1:] == pytest.approx(
            (n_tokens, log_prob, 10 ** (-log_prob / n_tokens))
        )


def test_per_language_thresholds_reject_only_low_quality_documents(spark):
    small_vocab_docs = [Document(n, generate_text(n, 150, 20)) for n in range(100, 300)]
    large_vocab_docs = [
        Document(n, generate_text(n, 150).replace("w", "r"), None)
        for n in range(300, 500)
    ]
    untrusted_lang_docs = [
        Document(n, generate_text(n, 150).replace("w", "f"), "fi")
        for n in range(500, 510)
    ]
    # Deliberately corrupted texts, plus one that fails only the small-vocabulary language's threshold.
    bad_texts = [
        generate_text(1, 150).replace(" ", "$$ "),
        "w1 " * 150,
        generate_text(2, 150).replace("w", "r"),
    ]
    bad_texts += ["", None]
    rows = [
        *small_vocab_docs,
        *large_vocab_docs,
        *untrusted_lang_docs,
        *(Document(n, text) for n, text in enumerate(bad_texts)),
    ]
    documents_df = create_corpus_df(
        spark, [*rows, small_vocab_docs[0], Document(None, small_vocab_docs[1].text)]
    )
    trusted_df = documents_df.where("doc_id BETWEEN 100 AND 499")
    results = (
        train_quality_classifier(documents_df, trusted_df)
        .classify(documents_df)
        .collect()
    )

    thresholds = {row.lang: row.threshold for row in results}
    assert thresholds["en"] * 3 < thresholds[None] < thresholds["fi"]
    assert len(results) == len(rows) + 1
    assert {row.doc_id for row in results if not row.kept and row.lang != "fi"} == {
        0,
        1,
        2,
        3,
        4,
    }
    assert sum(row.kept for row in results if row.lang == "fi") >= 5


@pytest.fixture(scope="module")
def english_classifier(spark):
    trusted_df = create_corpus_df(
        spark, [generate_text(n, 150, 20) for n in range(100, 300)]
    )
    return train_quality_classifier(trusted_df, trusted_df)


def test_trusted_threshold_applies_when_most_documents_are_low_quality(
    spark, english_classifier
):
    clean_texts = [generate_text(n, 150, 20) for n in range(5)]
    # Synthetic corrupted texts, both duplicated and distinct.
    corrupted_texts = [
        generate_text(n, 150).replace(" ", "$$ ") for n in [0] * 20 + list(range(10))
    ]
    results = english_classifier.classify(
        create_corpus_df(spark, clean_texts + corrupted_texts)
    ).collect()
    assert {row.doc_id for row in results if row.kept} == set(range(5))
    assert {row.threshold for row in results} == {
        english_classifier.limits.first().limit
    }


def test_duplicates_count_once_for_language_without_trusted_threshold(
    spark, english_classifier
):
    clean_texts = [
        f"{generate_text(n, 75, 20)} {generate_text(n, 75).replace('w', 'f')}"
        for n in range(5)
    ]
    # Synthetic corrupted text.
    corrupted_text = generate_text(0, 150).replace(" ", "$$ ")
    rows = [
        Document(n, text, "fi")
        for n, text in enumerate(clean_texts + [corrupted_text] * 20)
    ]
    baseline = english_classifier.classify(create_corpus_df(spark, rows[:6])).collect()
    with_duplicates = english_classifier.classify(
        create_corpus_df(spark, [*rows, rows[-1]])
    ).collect()
    assert sum(row.kept for row in baseline) >= 3
    assert {row.doc_id for row in with_duplicates if row.kept} <= set(range(5))
    assert sorted(with_duplicates)[:6] == sorted(baseline)


def test_keeps_all_documents_with_words_when_trusted_set_is_empty(spark):
    empty_df = create_corpus_df(spark, [])
    classifier = train_quality_classifier(empty_df, empty_df)
    result_df = classifier.classify(
        create_corpus_df(spark, ["a few words", "$$", None])
    )
    assert sorted(result_df.select("doc_id", "kept").collect()) == [
        (0, True),
        (1, True),
        (2, False),
    ]
    assert classifier.classify(empty_df).collect() == []


def test_predicts_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    documents_df, labels_df = (
        queries.read_table(spark, data_dir, n) for n in ("documents", "labels")
    )
    classifier = train_quality_classifier(
        documents_df, labels_df.where("quality = 1 AND doc_id % 2 = 0")
    )
    predictions = dict(
        classifier.classify(documents_df).select("doc_id", "kept").collect()
    )
    held_out = [
        x
        for x in pq.read_table(data_dir / "labels.parquet").to_pylist()
        if x["doc_id"] % 2
    ]
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        correct = [
            predictions[row["doc_id"]] == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert sum(correct) / len(correct) >= min_recall
