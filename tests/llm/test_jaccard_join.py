import random
from collections import Counter
from itertools import combinations

import pytest

from tableferry.llm import (
    JaccardJoin,
    drop_near_duplicates,
    jaccard_join,
    queries,
    queries_sql,
)
from tests.helpers import assert_equals_sql, to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    create_corpus_df,
    split_lowercase_words,
    generate_text,
)


def shingles(text, width):
    words = split_lowercase_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, percent):
    return left and right and 100 * len(left & right) >= percent * len(left | right)


def brute_force_components(documents, width=5, percent=75):
    shingle_sets = [shingles(row.text, width) for row in documents]
    components = [{index} for index in range(len(shingle_sets))]
    for i, j in combinations(range(len(shingle_sets)), 2):
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], percent):
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    member_ids = [
        {documents[index].doc_id for index in component} - {None}
        for component in components
    ]
    rows = zip(documents, shingle_sets, member_ids)
    return Counter(
        (row.doc_id, len(shingle_set), min(ids, default=None))
        for row, shingle_set, ids in rows
    )


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_word_sequence(start, length):
    return " ".join(f"n{number}" for number in range(start, start + length))


def test_components_match_brute_force_on_edge_cases_chains_and_threshold(
    spark, like_a_cluster
):
    passage = generate_text(20, 60)
    texts = [
        *[make_word_sequence(start, 74) for start in range(0, 90, 10)],
        *[
            make_word_sequence(1000, 104),
            make_word_sequence(1000, 79),
            make_word_sequence(2000, 104),
            make_word_sequence(2000, 78),
        ],
        *[
            apply_random_edits(generate_text(21, 150), seed % 7, seed)
            for seed in range(30)
        ],
        *[f"{passage} {make_word_sequence(3000 + 100 * n, 3 * n)}" for n in range(12)],
        *["ONE", "a b c d", "A  b\nc d", "a b c", "a b c d e", "É", "é"],
    ]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *(Document(500 - n, text) for n, text in enumerate(texts)),
    ]
    documents += [
        Document(0, generate_text(13, 55) + " more"),
        Document(12, generate_text(12, 70) + " more"),
    ]
    components_df = JaccardJoin(create_corpus_df(spark, documents)).components()
    assert to_multiset(components_df) == brute_force_components(documents)


@pytest.mark.parametrize("width, percent, fragments", [(1, 60, 7), (2, 35, 2)])
def test_finds_all_similar_pairs_in_dense_random_sets(
    spark, monkeypatch, width, percent, fragments
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    documents = [
        Document(n, generate_text(n % 110, 2 + n % 11, vocabulary=25))
        for n in range(120)
    ]
    join = JaccardJoin(
        create_corpus_df(spark, documents),
        width=width,
        percent=percent,
        fragments=fragments,
    )
    assert to_multiset(join.components()) == brute_force_components(
        documents, width, percent
    )

    representatives = {
        shingles(row.text, width): row.doc_id for row in reversed(documents)
    }
    assert {row.doc_id: row.representative for row in join.membership().collect()} == {
        row.doc_id: representatives[shingles(row.text, width)] for row in documents
    }
    assert to_multiset(join.pairs()) == {
        (
            *sorted([representatives[left], representatives[right]]),
            len(left & right),
            len(left | right),
        ): 1
        for left, right in combinations(representatives, 2)
        if meets_jaccard_threshold(left, right, percent)
    }


def test_large_component_and_shared_passage_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_links = JaccardJoin._links

    def count_pairs(join, pairs_df):
        pair_counts.append(pairs_df.select("a", "b").distinct().count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_links", count_pairs)
    near_duplicates = [f"{make_word_sequence(0, 100)} own{n}" for n in range(400)]
    partial_overlaps = [
        f"{make_word_sequence(500, 60)} {make_word_sequence(1000 + 100 * n, 12)}"
        for n in range(400)
    ]
    components_df = JaccardJoin(
        create_corpus_df(spark, near_duplicates + partial_overlaps)
    ).components()
    assert sorted(row.component_id for row in components_df.collect()) == [0] * 400 + [
        *range(400, 800)
    ]
    assert sum(pair_counts) == 399


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, small_dir):
    result_df = queries.jaccard_join(spark, small_dir)
    assert_equals_sql(result_df, queries_sql.NEAR_DUPLICATE_COMPONENTS, small_dir)
