from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry.errors import OptionError
from tableferry.functions.partitions import Partition
from tableferry.operators import caps
from tableferry.operators.caps import cap_rows
from tableferry.operators.selection import find_partitions
from tests.helpers import create_df, get_physical_plan


@pytest.fixture
def days(spark):
    start_date = date(2023, 12, 20)
    return create_df(
        spark,
        "day DATE, feed STRING",
        [(start_date + timedelta(n), "X") for n in range(80)],
    )


@pytest.mark.parametrize(
    "rule, moment, name",
    [
        ("half_month", datetime(2024, 11, 15, 23, 59, 59), "NOV_241"),
        ("half_month", datetime(2024, 11, 16), "NOV_242"),
        ("half_month", datetime(2005, 2, 28), "FEB_052"),
        ("day", datetime(2024, 12, 1), "P20241201"),
        ("month", datetime(2024, 1, 31, 12), "M202401"),
    ],
)
def test_partition_names(spark, rule, moment, name):
    df = create_df(spark, "at TIMESTAMP_NTZ, feed STRING", [(moment, "ORBIT")])
    source = ferry.View(df, partitioning=ferry.Partitioning(rule, "at", "feed"))
    selection = ferry.select_rows(source, partition=name)
    assert selection.labelled.collect() == [(moment, "ORBIT", name, f"{name}_ORBIT")]


def test_partitions_are_listed_oldest_first_with_date_bounds(days):
    partitions = find_partitions(
        ferry.View(days, partitioning=ferry.Partitioning("half_month", "day"))
    )
    assert partitions.names == (
        "DEC_232",
        "JAN_241",
        "JAN_242",
        "FEB_241",
        "FEB_242",
        "MAR_241",
    )
    assert partitions.members[4] == Partition(
        "FEB_242", date(2024, 2, 16), date(2024, 2, 29)
    )


def test_range_partitions_support_custom_names_and_persist_with_table(table, days):
    last_days = {"WINTER": "2024-02-29", "OLD": date(2023, 12, 31)}
    table("t").create_as(days, ferry.Partitioning("range", "day", last_days=last_days))
    assert find_partitions(table("t")).members == (
        Partition(None),
        Partition("OLD", date.min, date(2023, 12, 31)),
        Partition("WINTER", date(2024, 1, 1), date(2024, 2, 29)),
    )
    view = ferry.View(days, partitioning=table("t").partitioning)
    assert ferry.select_rows(view, partition="OLD").rows.count() == 12


def test_two_digit_year_matches_any_century(spark):
    df = create_df(
        spark, "day DATE", [(date(year, 11, 3),) for year in (1924, 1999, 2024)]
    )
    source = ferry.View(df, partitioning=ferry.Partitioning("half_month", "day"))
    assert ferry.select_rows(source, partition="NOV_241").rows.count() == 2


def test_selects_exact_rows_from_many_noncontiguous_partitions(days):
    source = ferry.View(days, partitioning=ferry.Partitioning("day", "day"))
    selection = ferry.select_rows(source, partition="P.*[13579]")
    assert sorted(selection.rows.collect()) == [
        row for row in days.collect() if row.day.day % 2
    ]


def test_subpartition_pattern_matches_substring(days):
    source = ferry.View(
        days, partitioning=ferry.Partitioning("half_month", "day", "feed")
    )
    assert ferry.select_rows(source, subpartition="N_24").partitions.names == (
        "JAN_241_X",
        "JAN_242_X",
    )


@pytest.mark.parametrize(
    "span, names",
    [
        (2, ("M202403",)),
        ("3", ("M202402", "M202403")),
        ("2:5", ("M202402",)),
        ("31:", ("M202312", "M202401")),
        (":1", ("M202403",)),
        ("400:500", ()),
    ],
)
def test_recent_days_selects_whole_partitions(days, span, names):
    source = ferry.View(days, partitioning=ferry.Partitioning("month", "day"))
    selection = ferry.select_rows(
        source, recent=ferry.RecentDays(date(2024, 3, 2), span)
    )
    assert selection.partitions.names == names
    assert selection.rows.count() == sum(
        f"M{row.day:%Y%m}" in names for row in days.collect()
    )


def test_open_ended_range_defaults_to_750_day_lookback():
    assert ferry.RecentDays(date(2025, 1, 1), "1:").bounds() == (
        date(2025, 1, 1) - timedelta(749),
        date(2024, 12, 31),
    )


@pytest.mark.parametrize("span", ["", "0", "5:5", "-1", "a:b", "1:2:3"])
def test_rejects_malformed_ranges(span):
    with pytest.raises(OptionError):
        ferry.RecentDays(date(2024, 1, 1), span).bounds()


def test_created_since_excludes_midnight_boundary(spark):
    midnight = datetime(2024, 12, 30)
    rows = [(midnight,), (midnight + timedelta(microseconds=1),), (None,)]
    is_recent = ferry.created_since("at", date(2025, 1, 1), 2)
    assert create_df(spark, "at TIMESTAMP_NTZ", rows).where(is_recent).collect() == [
        rows[1]
    ]


@pytest.mark.parametrize("cap", [3, 1500])
def test_cap_keeps_first_rows_per_group(spark, like_a_cluster, cap):
    df = spark.range(0, 4000, 1, 5).withColumn("g", F.least(F.col("id"), F.lit(2)))
    top_rows = cap_rows(df, cap, [F.desc("id")], "g").collect()
    assert sorted(row.id for row in top_rows) == [0, 1, *range(4000 - cap, 4000)]
    unordered_rows = cap_rows(df, cap, group="g").collect()
    assert Counter(row.g for row in unordered_rows) == {0: 1, 1: 1, 2: cap}


def test_small_ordered_cap_applies_before_shuffle(spark, monkeypatch):
    plans, original_sort = [], caps.SortedRows
    monkeypatch.setattr(
        caps,
        "SortedRows",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_sort(df, *args),
    )
    cap_rows(spark.range(100).withColumn("g", F.col("id") % 2), 5, ["id"], "g")
    assert "row_number(), 5, Partial" in plans[0]


def test_large_cap_is_exact_and_written_by_multiple_tasks(spark, table):
    df = spark.range(0, 3_000_000, 1, 16)
    target = table("t").create(df.schema)
    assert (
        ferry.copy_table(ferry.View(df), target, cap=2_000_000).rows_written
        == 2_000_000
    )
    assert (
        target.read().distinct().count() == 2_000_000
        and len(target.read().inputFiles()) > 1
    )


@pytest.mark.parametrize("cap", [1, 64, 700, 5000])
def test_file_source_is_capped_without_sort_or_shuffle(
    spark, tmp_path, monkeypatch, cap
):
    monkeypatch.setattr(caps, "STRETCH_ROWS", 128)
    df = spark.range(0, 4000, 1, 5).withColumn("g", (F.col("id") % 40 > 0).cast("int"))
    df.write.parquet(f"{tmp_path}/t")
    source = ferry.FileTable(
        spark, f"{tmp_path}/t", partitioning=ferry.Partitioning("value", "g")
    )
    capped_df = ferry.select_rows(
        source, partition=".*", where="id % 2 = 0", cap=cap
    ).rows
    assert "Sort" not in get_physical_plan(
        capped_df
    ) and " Exchange" not in get_physical_plan(capped_df)
    matching_rows = {row for row in capped_df.collect() if row.id % 2 == 0}
    assert Counter(row.g for row in matching_rows) == {
        0: min(cap, 100),
        1: min(cap, 1900),
    }
    assert capped_df.count() == len(matching_rows)


def test_selective_pattern_handles_high_partition_cardinality(spark):
    source = ferry.View(
        spark.range(300_000), partitioning=ferry.Partitioning("value", "id")
    )
    assert ferry.select_rows(source, partition="27182").rows.collect() == [(27182,)]


@pytest.mark.parametrize(
    "rule, deciding, mask, pushed, times",
    [
        ("value", "id", ".*[02468]", "In(id, [", 1),
        ("day", "day", "P.*", "LessThan(day,", 1000),
    ],
)
def test_pushes_down_predicates_for_hundreds_of_noncontiguous_partitions(
    spark, tmp_path, configure, rule, deciding, mask, pushed, times
):
    configure({"spark.sql.maxMetadataStringLength": 10**6})
    day_col = F.expr("date_add(DATE'2020-01-01', 2 * id::INT)")
    spark.range(1000).withColumn("day", day_col).write.parquet(f"{tmp_path}/t")
    partitioning = ferry.Partitioning(rule, deciding)
    source = ferry.FileTable(spark, f"{tmp_path}/t", partitioning=partitioning)
    selection = ferry.select_rows(source, partition=mask)
    assert (
        get_physical_plan(selection.rows).partition("PushedFilters")[2].count(pushed)
        == times
    )
    assert selection.rows.count() == len(selection.partitions.names) >= 500


@pytest.mark.parametrize(
    "rule, name, first, last",
    [
        ("day", "P20240229", date(2024, 2, 29), date(2024, 2, 29)),
        ("half_month", "FEB_242", date(2024, 2, 16), date(2024, 2, 29)),
        ("half_month", "DEC_501", date(1950, 12, 1), date(1950, 12, 15)),
        ("month", "M202302", date(2023, 2, 1), date(2023, 2, 28)),
    ],
)
def test_parses_date_bounds_from_partition_name(rule, name, first, last):
    partitioning = ferry.Partitioning(rule, "day", "feed")
    assert partitioning.partition_named(name) == Partition(name, first, last)
    assert (
        partitioning.partition_named(f"{name}_A_B", "subpartition_name").sub_value
        == "A_B"
    )
    for invalid_name in ("P20230229", "XYZ_241", "M202413", f"{name}_A"):
        with pytest.raises(OptionError):
            partitioning.partition_named(invalid_name)


def test_pushes_down_derived_partition_predicates_and_filters(
    spark, tmp_path, days, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    days.write.parquet(str(tmp_path / "days"))
    partitioning = ferry.Partitioning("half_month", "day", "feed")
    source = ferry.FileTable(spark, str(tmp_path / "days"), partitioning=partitioning)
    for options in (
        {"partition": "JAN_242", "where": "feed = 'X'"},
        {"subpartition": "JAN_242_X"},
    ):
        plan = get_physical_plan(ferry.select_rows(source, **options).rows)
        assert "GreaterThanOrEqual(day,2024-01-16), LessThan(day,2024-02-01)" in plan
        assert "EqualTo(feed,X)" in plan and "Exchange" not in plan


def test_stored_partitions_are_pruned(table, days):
    source = table("t").create_as(days, ferry.Partitioning("half_month", "day"))
    files = ferry.select_rows(source, partition="JAN_242").rows.inputFiles()
    assert files and all("partition_name=JAN_242" in path for path in files)
