import pytest
from pyspark.errors import PySparkException

import tableferry as ferry
from tableferry.errors import OptionError, SchemaMismatchError
from tableferry.operators import merge
from tests.helpers import to_multiset, create_df, ids

COLUMNS = "id INT, version INT, part STRING"
PART_PARTITIONING = ferry.Partitioning("value", "part")
ROWS = [(1, 1, "A"), (1, 1, "A"), (2, None, "A"), (3, 5, "B"), (4, 1, "C"), (4, 1, "C")]


@pytest.fixture(params=[PART_PARTITIONING, None], ids=["partitioned", "plain"])
def target(request, spark, table):
    return table("t").create_as(create_df(spark, COLUMNS, ROWS), request.param)


def test_delete_keeps_rows_where_predicate_is_null(target):
    assert ferry.delete_rows(target, "version < 5") == 4
    assert ids(target) == [2, 3]
    assert ferry.delete_rows(target, "version < 5") == 0
    assert ids(target) == [2, 3]


def test_update_uses_original_values_and_can_change_partition(target):
    assignments = {"id": "version", "version": "id", "part": "'C'"}
    assert ferry.update_rows(target, "version > 1", assignments) == 1
    assert to_multiset(target.read()) == {
        (1, 1, "A"): 2,
        (2, None, "A"): 1,
        (5, 3, "C"): 1,
        (4, 1, "C"): 2,
    }


def test_failed_update_leaves_table_unchanged(target):
    with pytest.raises(PySparkException):
        ferry.update_rows(target, "id = 3", {"version": "raise_error('broken')"})
    with pytest.raises(SchemaMismatchError):
        ferry.update_rows(target, "id = 3", {"unknown": "1"})
    assert ids(target) == [1, 1, 2, 3, 4, 4]


def test_upsert_replaces_all_matched_rows_and_keeps_unmatched_rows(spark, target):
    source_rows = [
        (1, None, "A"),
        (1, 0, "A"),
        (1, 0, "A"),
        (None, 1, "B"),
        (9, None, "D"),
    ]
    source = ferry.View(create_df(spark, COLUMNS, source_rows))
    unchanged_rows = {(2, None, "A"): 1, (3, 5, "B"): 1, (4, 1, "C"): 2}
    for expected_counts in ((2, 1), (0, 3)):
        report = ferry.upsert(source, target, ["id", "part"], ["version"])
        assert (report.keys_inserted, report.keys_replaced) == expected_counts
        assert to_multiset(target.read()) == {
            (1, 0, "A"): 1,
            (None, 1, "B"): 1,
            (9, None, "D"): 1,
            **unchanged_rows,
        }


def test_only_affected_partitions_are_rewritten(spark, table):
    target = table("t").create_as(create_df(spark, COLUMNS, ROWS), PART_PARTITIONING)
    unaffected_files = {
        path for path in target.read().inputFiles() if "part=A" not in path
    }
    ferry.delete_rows(target, "id = 2")
    ferry.update_rows(target, "id = 1", {"version": "2"})
    ferry.upsert(
        ferry.View(create_df(spark, COLUMNS, [(7, 1, "A")])),
        target,
        ["id", "part"],
        ["id"],
    )
    assert unaffected_files < set(target.read().inputFiles())


def test_upsert_rejects_key_that_can_span_partitions(spark, table):
    target = table("t").create_as(create_df(spark, COLUMNS, ROWS), PART_PARTITIONING)
    with pytest.raises(OptionError):
        ferry.upsert(target, target, ["id"], ["version"])


@pytest.mark.parametrize("hot_key_rows", [20, 10**6])
def test_upsert_result_is_independent_of_hot_key_threshold(
    spark, table, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(merge, "HOT_KEY_ROWS", hot_key_rows)
    target_rows = (
        [(1, 0, "A")] * 30 + [(2, 0, "A")] * 30 + [(None, 0, "B")] * 30 + [(5, 0, "B")]
    )
    source_rows = [(3, n, "A") for n in range(30)] + [
        (1, 7, "A"),
        (None, 8, "B"),
        (5, 9, "B"),
        (6, 1, "B"),
    ]
    target = table("hot").create_as(
        create_df(spark, COLUMNS, target_rows), PART_PARTITIONING
    )
    source = ferry.View(create_df(spark, COLUMNS, source_rows))
    report = ferry.upsert(source, target, ["id", "part"], ["version"])
    assert to_multiset(target.read()) == {(2, 0, "A"): 30} | dict.fromkeys(
        source_rows[29:], 1
    )
    assert (report.keys_inserted, report.keys_replaced) == (2, 3)


def test_upsert_counts_duplicate_keys_once(spark, target):
    source_rows = [(n, version, "C") for n in (4, 5) for version in (None, 2, 3, 3)]
    source = ferry.View(create_df(spark, COLUMNS, source_rows))
    report = ferry.upsert(source, target, ["id", "part"], ["version"])
    assert (report.keys_inserted, report.keys_replaced) == (1, 1)
    assert to_multiset(target.read().where("part = 'C'")) == {
        (4, 3, "C"): 1,
        (5, 3, "C"): 1,
    }
    assert ids(target) == [1, 1, 2, 3, 4, 5]
