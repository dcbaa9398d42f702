from collections import Counter
from itertools import accumulate, cycle

import pytest

from tableferry.llm import mix_sources, queries
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    read_documents,
    split_words,
)


def brute_force_targets(documents):
    sizes = Counter()
    for row in documents:
        sizes[row.source] += len(split_words(row.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return sizes, targets | {
                source: scale * weights[source] for source in weights
            }
        targets |= {source: 2 * sizes[source] for source in capped}
        weights = {
            source: weights[source] for source in weights if source not in capped
        }


def test_job_samples_each_source_close_to_its_target(spark, small_dir):
    documents = read_documents(small_dir)
    sizes, targets = brute_force_targets(documents)
    sampled_words, max_doc_size = Counter(), Counter()
    actual = sorted(queries.source_mix(spark, small_dir).collect())
    for row, result in zip(documents, actual, strict=True):
        size = len(split_words(row.text))
        target = pytest.approx(targets[row.source])
        assert result[:4] == (row.doc_id, size, sizes[row.source], target)
        assert result.taken in (0, size, 2 * size)
        sampled_words[row.source] += result.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size[source]
        for source in targets
    )
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < max(max_doc_size.values())


def test_mixing_edge_cases_is_independent_of_partitioning(spark, like_a_cluster):
    sources = ["Z", "a", "é", "￿", "😀", "wordless"]
    documents = [*EDGE_CASE_DOCUMENTS, *[Document(30, "same row")] * 40]
    documents += [
        Document(20 + n, "w " * 99 * (5 - n), source=s) for n, s in enumerate(sources)
    ]
    sizes, targets = brute_force_targets(documents)
    corpus_df = create_corpus_df(spark, documents)
    mix = queries.build_training_mixture(corpus_df)
    usage = mix.usage().collect()
    assert Counter((*row[:3], round(row.target, 3)) for row in usage) == Counter(
        (
            row.doc_id,
            len(split_words(row.text)),
            sizes[row.source],
            round(targets[row.source], 3),
        )
        for row in documents
    )
    assert to_multiset(
        queries.build_training_mixture(
            create_corpus_df(spark, documents[::-1], 1)
        ).usage()
    ) == Counter(usage)

    sampled_df = mix.take(corpus_df)
    word_counts = Counter()
    assert sampled_df.columns == corpus_df.columns
    for row in sampled_df.collect():
        word_counts[row.doc_id] += len(split_words(row.text))
    assert +word_counts == +sum(
        (Counter({row.doc_id: row.taken}) for row in usage), Counter()
    )


def test_every_schedule_prefix_matches_target_proportions(spark, like_a_cluster):
    sources = ["hot"] * 600 + ["cold"] * 300 + ["unwanted"] * 100
    documents = [
        Document(n, "one two", source=source) for n, source in enumerate(sources)
    ]
    weights_df = create_df(
        spark, "source STRING, weight INT", [("hot", 3), ("cold", 1), ("absent", 9)]
    )
    mix = mix_sources(create_corpus_df(spark, documents), weights_df, budget_share=0.4)
    schedule = mix.schedule.orderBy("position").collect()
    assert [row.position for row in schedule] == list(range(0, 800, 2))
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)
    cumulative_hot_counts = accumulate(sources[row.doc_id] == "hot" for row in schedule)
    assert all(
        abs(count - 0.75 * n) <= 1 for n, count in enumerate(cumulative_hot_counts, 1)
    )
    assert 0 < sum(row.doc_id in range(300) for row in schedule) < 200
    assert max(row.doc_id for row in schedule) < 900


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_when_corpus_has_no_words(spark, texts):
    usage_df = queries.build_training_mixture(create_corpus_df(spark, texts)).usage()
    assert sorted(usage_df.collect()) == [(n, 0, 0, 0.0, 0) for n in range(len(texts))]
