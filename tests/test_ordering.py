import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tableferry.operators.ordering import (
    SortedRows,
    top_n_rows,
    sort_with_balanced_partitions,
)
from tests.helpers import create_df, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_row_numbers_follow_sort_order_across_partitions(spark):
    values = [*random.Random(1).choices(range(50), k=400), *[7] * 300, None, None]
    df = create_df(spark, "v INT", [(value,) for value in values]).repartition(6)
    actual = SortedRows(df, [F.desc_nulls_last("v")]).numbered("n").collect()
    expected = [*sorted(values[:-2], reverse=True), None, None]
    assert actual == [
        (value, row_number) for row_number, value in enumerate(expected, start=1)
    ]


def test_running_totals_span_partitions_within_each_group(spark):
    group_sizes = {"hot": 500, "small": 3, None: 200, "single": 1}
    rows = [
        (group, key, key % 5 - 1)
        for group, size in group_sizes.items()
        for key in range(size)
    ]
    sorted_rows = SortedRows(
        create_df(spark, "g STRING, k INT, w INT", rows), ["k"], by=["g"]
    )
    totals = sorted_rows.with_running_total(F.col("w"), "t").collect()
    for group, size in group_sizes.items():
        actual = [
            row.t
            for row in sorted((r for r in totals if r.g == group), key=lambda r: r.k)
        ]
        assert actual == list(accumulate(key % 5 - 1 for key in range(size)))


def test_skewed_sort_key_is_spread_across_partitions(spark):
    df = spark.range(0, 16_000, 1, 16).select(
        F.least(F.col("id"), F.lit(100)).alias("v")
    )
    partition_ids = (
        sort_with_balanced_partitions(df, ["v"])
        .select(F.spark_partition_id())
        .collect()
    )
    assert max(Counter(partition_ids).values()) <= 16_000 / 4


def test_sorted_rows_handles_empty_input(spark):
    sorted_rows = SortedRows(create_df(spark, "v INT", []), ["v"])
    assert sorted_rows.numbered("n").collect() == []
    assert sorted_rows.with_running_total(F.col("v"), "t").collect() == []
    assert sorted_rows.total(F.col("v")) == 0


def test_top_n_rows_avoids_global_sort(spark):
    top_df = top_n_rows(spark.range(0, 1000, 1, 4), [F.desc("id")], 3)
    assert top_df.collect() == [(1, 999), (2, 998), (3, 997)]
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_df
    ) and "Exchange" not in get_physical_plan(top_df)


def test_running_totals_keep_one_task_per_partition(spark):
    df = spark.range(4000).withColumn(
        "team", F.greatest(F.expr("id div 10"), F.lit(199))
    )
    totals_df = SortedRows(df, ["id"], by=["team"]).with_running_total(
        F.lit(2), "total"
    )
    actual = totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert [row.id for row in actual] == list(range(4000))
    assert [row.total for row in actual] == [
        *range(2, 4001, 2),
        *list(range(2, 21, 2)) * 200,
    ]
    assert {row.task for row in actual} == set(range(8))
