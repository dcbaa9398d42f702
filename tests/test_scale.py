"""Test behavior that matters at cluster scale: task retries, data skew and output file counts."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry import storage
from tableferry.warehouse import inspections, operations, query_copies
from tests.helpers import ids, get_physical_plan

PART_PARTITIONING = ferry.Partitioning("value", "part")


def count_files_per_partition(table) -> Counter:
    return Counter(
        re.search(r"part=(\d+)", path)[1] for path in table.read().inputFiles()
    )


@pytest.fixture
def flaky(spark):
    """Return a 100-row DataFrame whose tasks each fail once, after yielding their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id BIGINT")


@pytest.fixture
def tiny_skew_limits(configure):
    """Disable auto-broadcast joins and lower AQE thresholds so a few kilobytes count as skew."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.minPartitionNum": 32,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(table, tmp_path, flaky):
    target = table("t").create(flaky.schema)
    for mode in ("append", "replace"):
        assert ferry.load_rows(flaky, target, mode=mode).rows_written == 100
        assert ids(target) == list(range(100))
    export = ferry.export_rows(flaky, f"{tmp_path}/out")
    assert (export.manifest.record_count, ids(export)) == (100, list(range(100)))


def test_task_retries_leave_no_gaps_in_row_numbers(tmp_path, flaky, like_a_cluster):
    export = ferry.export_numbered(flaky, ["id"], f"{tmp_path}/out")
    assert sorted(export.read().collect()) == [(n + 1, n) for n in range(100)]


def test_task_retries_do_not_affect_copy_row_limit(table, flaky):
    target = table("t").create(flaky.schema)
    ferry.copy_table(ferry.View(flaky), target, cap=70)
    assert len(set(ids(target))) == target.count() == 70


def test_source_is_evaluated_once_when_rows_are_rejected(spark, table, tmp_path):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    df = spark.range(10).selectExpr("if(id = 3, 'a|b', 'a') AS text")
    df = df.mapInArrow(count_rows, "text STRING")
    assert ferry.export_rows(df, f"{tmp_path}/out").set_aside().collect() == [("a|b",)]
    target = table("t").create(ferry.declare("text VARCHAR(1)"))
    report = ferry.load_rows(
        df, target, match="name", rejects=ferry.Rejects(f"{tmp_path}/bad")
    )
    assert (report.rows_written, report.rows_rejected, rows_evaluated.value) == (
        9,
        1,
        20,
    )


def test_sharded_copy_avoids_shuffle_and_upsert_shuffles_once(
    spark, table, monkeypatch
):
    df = spark.range(100).withColumn("part", F.col("id") % 2)
    source = table("s").create_as(df)
    target = table("t").create(df.schema, PART_PARTITIONING)
    plans = []
    original_insert = ferry.CatalogTable._insert
    monkeypatch.setattr(
        type(target),
        "_insert",
        lambda self, insert_df: plans.append(get_physical_plan(insert_df))
        or original_insert(self, insert_df),
    )
    ferry.copy_sharded(source, target, "id", 4)
    ferry.upsert(source, target, ["id", "part"], latest_by=["id"])
    assert [plan.count("Exchange") for plan in plans] == [0, 1]


def test_skewed_account_key_triggers_skew_join(spark, data_root, tiny_skew_limits):
    table_names = ("trades", "trade_details", "accounts", "markets")
    tables = {
        name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in table_names
    }
    skewed_account_id = F.when(F.col("trade_id") % 2 == 0, 5).otherwise(
        F.col("account_id")
    )
    tables["trades"] = tables["trades"].withColumn("account_id", skewed_account_id)
    for name, df in tables.items():
        df.createOrReplaceTempView(f"skewed_{name}")
    wide_df = spark.sql(
        query_copies.WIDE_TRADES, {name: f"skewed_{name}" for name in table_names}
    )
    wide_df.collect()
    assert re.search(r"Join\(skew=true\) \[account_id", get_physical_plan(wide_df))


def test_children_of_one_node_are_spread_across_tasks(
    spark, monkeypatch, tiny_skew_limits
):
    original_materialize = storage.materialize
    largest_file_fractions = []

    def materialize_and_record_skew(*args):
        materialized_df = original_materialize(*args)
        rows_per_file_df = materialized_df.groupBy("_metadata.file_name").count()
        largest_file_fractions.append(
            rows_per_file_df.agg(F.max("count") / F.sum("count")).first()[0]
        )
        return materialized_df

    monkeypatch.setattr(storage, "materialize", materialize_and_record_skew)
    child_col = F.md5(F.col("id").cast("string")).alias("child")
    edges_df = spark.range(0, 20_000, 1, 8).select(
        child_col, F.lit("root").alias("parent")
    )
    nested_sets_df = ferry.Hierarchy(edges_df, "root").nested_sets()
    assert nested_sets_df.agg(
        F.count_distinct("left_no"), F.max("right_no")
    ).first() == (20_000, 40_001)
    assert max(largest_file_fractions) < 0.4


@pytest.mark.parametrize(
    "job, pushed, read",
    [
        (operations.point_lookup, "EqualTo(trade_id,101652)", 4),
        (operations.page_rows, "GreaterThanOrEqual(trade_id,100872)", 3),
        (operations.top_k, "EqualTo(currency,GBP)", 4),
        (inspections.reconcile_counts, "", 1),
        (
            inspections.expected_load_volumes,
            "GreaterThanOrEqual(business_date,2023-10-01)",
            2,
        ),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, data_root, configure, job, pushed, read
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(job(spark, f"{data_root}/sf0.001"))
    assert pushed in plan
    assert {
        read_schema.count(":") for read_schema in re.findall(r"ReadSchema: (.*)", plan)
    } == {read}


def test_regroup_avoids_small_files(spark, table):
    df = spark.range(0, 600, 1, 6).withColumn("part", F.col("id") % 2)
    target = table("t").create(df.schema, PART_PARTITIONING)
    ferry.load_rows(df, target, regroup=True)
    assert count_files_per_partition(target) == {"0": 1, "1": 1}


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    df = spark.range(0, 600, 1, 6).withColumn("part", F.least(F.col("id"), F.lit(1)))
    target = table("t").create_as(df, PART_PARTITIONING)
    assert ferry.compact_partitions(target, small_file_bytes=10) == ()
    assert count_files_per_partition(target) == {"0": 1, "1": 6}
    assert ferry.compact_partitions(target) == ("1",)
    assert (count_files_per_partition(target), ids(target)) == (
        {"0": 1, "1": 1},
        list(range(600)),
    )
