import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tableferry.llm import queries, queries_sql, search_top_k, threshold_search
from tableferry.llm.threshold_search import SortedListIndex
from tests.helpers import assert_equals_sql, to_multiset, create_df, get_physical_plan

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@settings(deadline=None, max_examples=300)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 40), st.integers(0, 4)),
        elements=st.integers(-3, 3),
    ),
    st.integers(1, 5),
)
def test_early_termination_returns_exact_top_k_including_ties(vectors, k):
    scores = vectors @ vectors[0]
    expected = sorted(range(1, len(vectors)), key=lambda index: -scores[index])[:k]
    hits = SortedListIndex(vectors).search(vectors[0], k, np.arange(len(vectors)) == 0)
    assert (hits.places.tolist(), hits.scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


def test_score_bound_prunes_most_vectors_in_low_dimensions():
    vectors = np.random.default_rng(1).normal(0, 1000, (20_000, 3)).astype(np.int64)
    hits = SortedListIndex(vectors).search(
        np.array([5, -7, 1]), 10, np.zeros(20_000, bool)
    )
    assert hits.scored < 2_000


def test_block_search_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    valid_rows = [(n, [rng.randint(-3, 3) / 700 for _ in range(3)]) for n in range(60)]
    valid_rows += [
        valid_rows[7],
        (60, []),
        (61, [0.0] * 3),
        (62, [0.5]),
        (63, [-1e-9] * 5),
        (64, [1e6]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (70, None),
        (71, [9.0, None]),
        (72, [math.nan]),
        (73, [math.inf]),
    ]
    vectors_df = create_df(spark, COLUMNS, [*valid_rows, *invalid_rows, (74, [1e300])])
    vectors_df = vectors_df.withColumns(
        {name: F.lit("extra") for name in ("vector", "row", "score")}
    )
    result_df = search_top_k(
        vectors_df, vectors_df, k=4, block_values=60, block_queries=25
    )

    expected = Counter()
    quantized = [
        (n, [math.floor(1024 * x) for x in vector]) for n, vector in valid_rows
    ]
    for query_id, query in dict(quantized).items():
        neg_scores = [
            (-sum(map(math.prod, zip(query, v))), n)
            for n, v in quantized
            if n != query_id
        ]
        top_k = enumerate(sorted(neg_scores)[:4], 1)
        expected.update(
            (query_id, rank, n, -neg_score) for rank, (neg_score, n) in top_k
        )
    assert to_multiset(result_df) == expected
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_results_are_unchanged_when_block_pairs_exceed_max_tasks(spark, monkeypatch):
    vectors_df = create_df(
        spark, COLUMNS, [(n, [math.sin(n), math.cos(3 * n)]) for n in range(40)]
    )
    expected = to_multiset(search_top_k(vectors_df, vectors_df, k=3))
    monkeypatch.setattr(threshold_search, "MAX_TASKS", 3)
    result_df = search_top_k(
        vectors_df, vectors_df, k=3, block_values=20, block_queries=10
    )
    assert to_multiset(result_df) == expected
    assert set(
        re.findall(
            r"hashpartitioning\(block#\d+, batch#\d+, (\d+)",
            get_physical_plan(result_df),
        )
    ) == {"3"}


def test_single_high_dimensional_vector_does_not_inflate_block_memory():
    block = pa.table(
        {"vec_id": range(1001), "vector": [*([n] for n in range(1000)), [2] * 20_000]}
    )
    tracemalloc.start()
    hits = threshold_search._search_block(block.take([1, 1000]), block, k=1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    results = set(zip(*hits.to_pydict().values()))
    assert results >= {(1, 999, 999), (1000, 999, 1998)} and peak_bytes < 50 << 20


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_df(spark, COLUMNS, [(1, [1.0]), (2, [-1.0])])
    empty_df = create_df(spark, COLUMNS, [])
    assert sorted(search_top_k(vectors_df, vectors_df, scale=1).collect()) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert (
        search_top_k(empty_df, vectors_df).collect()
        == search_top_k(vectors_df, empty_df).collect()
        == []
    )


def test_job_matches_reference_sql(spark, small_dir):
    result_df = queries.top_k_search(spark, small_dir)
    assert_equals_sql(result_df, queries_sql.HIGHEST_INNER_PRODUCTS, small_dir)
