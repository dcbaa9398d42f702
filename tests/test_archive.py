import gzip
from datetime import date
from pathlib import Path

import pytest

import tableferry as ferry
from tableferry import storage
from tests.helpers import create_df, ids

COLUMNS = "id INT, day DATE, note STRING"
ROWS = [
    (1, date(2024, 1, 5), 'a,"b"\r\n'),
    (2, date(2024, 1, 6), ""),
    (3, date(2024, 2, 1), None),
    (4, date(2024, 3, 1), "open"),
    (5, None, "undated"),
]
CUTOFF = date(2024, 3, 31)


@pytest.fixture
def target(spark, table):
    return table("t").create_as(
        create_df(spark, COLUMNS, ROWS), ferry.Partitioning("month", "day")
    )


def archived(spark, archive_dir):
    return sorted(
        (x.name, sorted(x.read().collect()))
        for x in ferry.list_archives(spark, archive_dir)
    )


def test_drops_partitions_only_after_archive_is_verified(spark, tmp_path, target):
    def corrupt_archive(archive):
        # Deliberately corrupt the archive without changing its row count.
        if archive.name == "M202402":
            part_path = str(next(Path(archive.folder).glob("part-*")))
            storage.write_bytes(spark, part_path, gzip.compress(b'3,"2024-02-01",""\n'))

    archive_dir = f"{tmp_path}/archives"
    original_files = set(target.read().inputFiles())
    results = ferry.archive_partitions(
        target, CUTOFF, archive_dir, before_check=corrupt_archive
    )
    assert [(x.rows, x.error is None) for x in results] == [(2, True), (0, False)]
    assert (ids(target), archived(spark, archive_dir)) == (
        [3, 4, 5],
        [("M202401", ROWS[:2])],
    )
    assert set(target.read().inputFiles()) < original_files

    target.append(create_df(spark, COLUMNS, ROWS[:2]))
    ferry.archive_partitions(target, CUTOFF, archive_dir)
    assert archived(spark, archive_dir) == [("M202401", ROWS[:2])] * 2 + [
        ("M202402", ROWS[2:3])
    ]


def test_retry_after_failure_before_partition_drop_does_not_duplicate_archive(
    spark, tmp_path, target
):
    archive_dir = f"{tmp_path}/archives"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ferry.CatalogTable, "publish", lambda *_: 1 / 0)
        ferry.archive_partitions(target, date(2024, 2, 1), archive_dir)
    ferry.archive_partitions(target, date(2024, 2, 1), archive_dir)
    assert (ids(target), archived(spark, archive_dir)) == (
        [3, 4, 5],
        [("M202401", ROWS[:2])],
    )
