import pytest

import tableferry as ferry
from tableferry.operators import integrity
from tests.helpers import to_multiset, create_df

COLUMNS = "a STRING, b STRING, part STRING"
PART_PARTITIONING = ferry.Partitioning("value", "part")

# Maps each partition name to (source rows, target rows).
COMPARISON_CASES = {
    "equal": ([("x", None), ("x", None)], [("x", None), ("x", None)]),
    "null_moved": ([("x", None)], [(None, "x")]),
    "null_or_empty": ([("x", None)], [("x", "")]),
    "other_copies": (
        [("x", "1"), ("x", "1"), ("y", "2")],
        [("x", "1"), ("y", "2"), ("y", "2")],
    ),
    "doubled": ([("x", "1")], [("x", "1"), ("x", "1")]),
    "lost": ([("x", "1")], []),
    "surplus": ([], [("x", "1")]),
}


def build_comparison_view(spark, side_index):
    rows = [
        (*row, name)
        for name, sides in COMPARISON_CASES.items()
        for row in sides[side_index]
    ]
    return ferry.View(create_df(spark, COLUMNS, rows), partitioning=PART_PARTITIONING)


def test_counts_are_compared_per_partition_and_in_total(spark):
    comparison_df = ferry.compare_counts(
        build_comparison_view(spark, 0), build_comparison_view(spark, 1)
    )
    results = {row[0]: row[1:] for row in comparison_df.collect()}
    assert len(results) == len(COMPARISON_CASES) + 1
    assert results["other_copies"] == (3, 3, 0, "equal")
    assert results["lost"] == (1, 0, -1, "missing")
    assert results["surplus"] == (0, 1, 1, "extra")
    assert results["ALL"] == (9, 10, 1, "differs")


@pytest.mark.parametrize("partitioning", [PART_PARTITIONING, None])
def test_empty_tables_are_equal(spark, partitioning):
    empty_view = ferry.View(create_df(spark, COLUMNS, []), partitioning=partitioning)
    assert ferry.compare_counts(empty_view, empty_view).collect() == [
        ("ALL", 0, 0, 0, "equal")
    ]


def test_distinct_key_counts_detect_duplicate_load(spark):
    comparison_df = ferry.compare_distinct_keys(
        build_comparison_view(spark, 0), build_comparison_view(spark, 1), "a"
    )
    results = {row[0]: row[1:] for row in comparison_df.collect()}
    assert (results["doubled"], results["lost"]) == ((1, 2, 1, 1), (1, 0, 1, 0))
    assert results["ALL"] == (9, 10, 2, 2)


def test_row_comparison_accounts_for_duplicates(spark):
    differences = ferry.compare_rows(
        build_comparison_view(spark, 0), build_comparison_view(spark, 1)
    ).collect()
    assert {row.part for row in differences} == set(COMPARISON_CASES) - {"equal"}
    assert ("x", "1", "other_copies", 2, 1) in differences
    assert (
        ferry.compare_rows(
            build_comparison_view(spark, 0), build_comparison_view(spark, 0)
        ).collect()
        == []
    )


@pytest.mark.parametrize("exact", [True, False])
def test_repair_recopies_only_mismatched_partitions(spark, table, exact):
    source = build_comparison_view(spark, 0)
    target = table("t").create_as(
        build_comparison_view(spark, 1).read(), PART_PARTITIONING
    )
    unaffected_files = {
        path
        for path in target.read().inputFiles()
        if "=equal" in path or "=surplus" in path
    }

    def run_repair():
        repairs = ferry.repair_partitions(source, target, exact=exact)
        return {entry.partition_name: entry.action for entry in repairs}

    skipped_partitions = {"equal": "kept", "surplus": "target_only"}
    assert run_repair() == {
        name: skipped_partitions.get(name, "recopied") for name in COMPARISON_CASES
    }
    assert to_multiset(target.read()) == {
        **to_multiset(source.read()),
        ("x", "1", "surplus"): 1,
    }
    assert unaffected_files < set(target.read().inputFiles())
    assert "recopied" not in run_repair().values()


def test_key_checks_count_rows_and_distinct_keys(spark):
    facts_df = create_df(
        spark, "id INT, ref STRING", [(1, "a"), (1, "A"), (2, "A"), (3, None), (4, "")]
    )
    extension_df = create_df(spark, "id INT", [(2,), (2,), (3,), (4,), (9,), (9,)])
    assert sorted(
        integrity.check_business_key(facts_df, extension_df, ["id"]).collect()
    ) == [
        ("no_extension", 2, 1),
        ("no_fact", 2, 1),
        ("repeated_key", 2, 1),
    ]
    foreign_keys = {
        "ref": integrity.ForeignKey(
            "ref", create_df(spark, "ref STRING", [("a",), ("a",), (None,)])
        ),
        "id": integrity.ForeignKey("id", facts_df),
    }
    assert integrity.check_foreign_keys(facts_df, foreign_keys).collect() == [
        ("ref", 3, 2),
        ("id", 0, 0),
    ]
