"""Test that a multi-partition overwrite is all-or-nothing, regardless of where it is interrupted."""

from contextlib import contextmanager
from itertools import count

import pytest

import tableferry as ferry
from tests.helpers import to_multiset, create_df, ids

COLUMNS = "id INT, part STRING"
OLD = [(1, "50% a/é"), (2, "B"), (3, None)]
NEW_ROWS = [(10, "50% a/é"), (12, None), (13, "new")]


@pytest.fixture
def target(spark, table):
    # Spark redacts table properties containing "url", which this table's paths do ("hourly").
    partitioning = ferry.Partitioning("value", "part")
    return table("hourly").create_as(create_df(spark, COLUMNS, OLD), partitioning)


@contextmanager
def failing_at(step: int, error: type[BaseException]):
    """Inject `error` into the catalog ALTER call at zero-based index `step`."""
    original_alter = ferry.CatalogTable._alter
    call_counter = count()

    def alter_or_fail(table, clause):
        if next(call_counter) == step:
            raise error
        original_alter(table, clause)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(ferry.CatalogTable, "_alter", alter_or_fail)
        yield


@pytest.mark.parametrize("step", range(6))
def test_replace_rolls_back_when_any_catalog_update_fails(spark, target, step):
    original_partitions = target.stored_partitions()
    with failing_at(step, OSError):
        target.replace(create_df(spark, COLUMNS, NEW_ROWS))
    assert (sorted(to_multiset(target.read())), target.stored_partitions()) == (
        OLD,
        original_partitions,
    )


@pytest.mark.parametrize(
    "write, expected",
    [
        (
            lambda table: table.append(create_df(table.spark, COLUMNS, [(4, "A")])),
            [1, 2, 3, 4],
        ),
        (lambda table: ferry.delete_rows(table, "id = 2"), [1, 3]),
        (
            lambda table: table.replace(
                create_df(table.spark, COLUMNS, []), where="id = 1"
            ),
            [2, 3],
        ),
    ],
)
def test_next_write_rolls_back_killed_load(spark, target, write, expected):
    with failing_at(5, SystemExit):
        target.replace(create_df(spark, COLUMNS, NEW_ROWS))
    write(ferry.CatalogTable(spark, target.name))
    assert ids(target) == expected


@pytest.mark.parametrize("step", [1, 2])
def test_failed_cross_partition_update_does_not_lose_or_duplicate_rows(target, step):
    with failing_at(step, OSError):
        ferry.update_rows(target, "id = 1", {"part": "'B'"})
    assert sorted(target.read().collect()) == OLD
