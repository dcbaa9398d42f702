import os
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

import tableferry as ferry
from tableferry.errors import OptionError
from tableferry.streaming import sinks
from tableferry.streaming.jobs import REJECT_COLUMNS
from tests.helpers import to_multiset, create_df, ids

COLUMNS = "id INT, day DATE, amount INT"
EARLY, LATE = date(2024, 1, 1), date(2024, 2, 1)
LOAD_ID_PARTITIONING = ferry.Partitioning("value", "load_id")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run(tmp_path):
    return ferry.StreamRun(f"{tmp_path}/progress")


@pytest.fixture
def arrive(spark, inbox):
    def write_batch(*rows):
        create_df(spark, COLUMNS, list(rows)).coalesce(1).write.parquet(
            str(inbox), mode="append"
        )

    return write_batch


@pytest.fixture
def stream(spark, inbox):
    return (
        spark.readStream.schema(COLUMNS)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(inbox))
    )


@contextmanager
def crash_after_publishing():
    """Fail a micro-batch after its rows are published but before the checkpoint is committed."""
    original_publish = ferry.CatalogTable.publish

    def publish_and_crash(table, staged):
        original_publish(table, staged)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ferry.CatalogTable, "publish", publish_and_crash)
        yield


def test_batch_replay_is_idempotent(table, tmp_path, stream, arrive, run):
    schema = ferry.declare(f"{COLUMNS}, load_id STRING")
    target = table("t").create(schema, ferry.Partitioning("month", "day", "load_id"))
    arrive((1, LATE, 5), (1, LATE, 5), (2, LATE, None))
    with crash_after_publishing():
        ferry.copy_stream(stream, target, run, where="amount > 0").awaitTermination()
    assert ids(target) == [1, 1]
    arrive((3, EARLY, 5), (4, LATE, 5))
    arrive((5, LATE, 0))
    ferry.copy_stream(stream, target, run, where="amount > 0").awaitTermination()
    assert ids(target) == [1, 1, 3, 4]

    independent_run = ferry.StreamRun(f"{tmp_path}/other_progress")
    ferry.copy_stream(
        stream, target, independent_run, where="id = 2"
    ).awaitTermination()
    assert ids(target) == [1, 1, 2, 3, 4]


def test_target_must_be_partitioned_by_load_id(table, stream, run):
    with pytest.raises(OptionError):
        ferry.copy_stream(stream, table("t").create(ferry.declare(COLUMNS)), run)


def test_loads_each_file_exactly_once_regardless_of_age(table, inbox, run):
    target = table("t").create(
        ferry.declare("id INT NOT NULL, load_id STRING"), LOAD_ID_PARTITIONING
    )
    rejects = table("rejects").create(
        ferry.declare(REJECT_COLUMNS), LOAD_ID_PARTITIONING
    )

    def process_available_files():
        layout = ferry.Delimited(terminator="\n")
        ferry.load_arriving_files(
            str(inbox), layout, target, rejects, run
        ).awaitTermination()

    (inbox / "a.dat").write_text("1\n\n1\n")
    with crash_after_publishing():
        process_available_files()
    process_available_files()
    (inbox / "b.dat").write_text("2\nx\n")
    os.utime(inbox / "b.dat", (1e9, 1e9))
    process_available_files()
    assert ids(target) == [1, 1, 2]
    assert to_multiset(rejects.read().drop("load_id")) == {
        ("a.dat", "", "id"): 1,
        ("b.dat", "x", "id"): 1,
    }


def test_late_arriving_record_does_not_overwrite_newer_record(
    table, stream, arrive, run
):
    target = table("t").create(ferry.declare(f"{COLUMNS}, first_day DATE"))
    options = {
        "key": ["id"],
        "latest_by": ["day", "amount"],
        "earliest": {"first_day": "day"},
    }
    arrive((1, LATE, None), (2, EARLY, None), (2, EARLY, -1))
    with crash_after_publishing():
        ferry.keep_latest(stream, target, run, **options).awaitTermination()
    arrive((1, EARLY, 9), (3, LATE, 3))
    ferry.keep_latest(stream, target, run, **options).awaitTermination()
    assert sorted(target.read().collect()) == [
        (1, LATE, None, EARLY),
        (2, EARLY, -1, EARLY),
        (3, LATE, 3, LATE),
    ]


def test_lag_metrics_are_updated_after_each_batch(spark, table, stream, arrive, run):
    replica = ferry.View(
        create_df(spark, COLUMNS, [(1, EARLY, 0)] * 3 + [(1, None, 0)])
    )
    metrics_ddl = (
        "source_rows BIGINT, target_rows BIGINT, rows_behind BIGINT, newest_created INT"
    )
    lag_table = table("lag").create(ferry.declare(f"day DATE, {metrics_ddl}"))

    def process_available_files():
        ferry.track_lag(
            stream, replica, lag_table, run, by=["day"], created="amount"
        ).awaitTermination()

    arrive((1, EARLY, 7), (2, LATE, None))
    with crash_after_publishing():
        process_available_files()
    assert set(to_multiset(lag_table.read())) == {
        (EARLY, 1, 3, -2, 7),
        (LATE, 1, 0, 1, None),
    }
    arrive((1, EARLY, 5), (3, None, 1))
    process_available_files()
    assert to_multiset(lag_table.read()) == {
        (EARLY, 2, 3, -1, 7): 1,
        (LATE, 1, 0, 1, None): 1,
        (None, 1, 1, 0, 1): 1,
    }


@pytest.mark.parametrize(
    "partitioning",
    [LOAD_ID_PARTITIONING, ferry.Partitioning("month", "day", "load_id")],
)
def test_compaction_bounds_partition_count_and_preserves_idempotency(
    spark, table, monkeypatch, partitioning
):
    monkeypatch.setattr(sinks, "FOLD_BATCHES", 3)
    target = table("t").create(
        ferry.declare(f"{COLUMNS}, load_id STRING"), partitioning
    )
    partitions_per_load = len(partitioning.columns)

    def append_batch(batch_id):
        batch_df = create_df(
            spark, COLUMNS, [(batch_id, EARLY, 0), (batch_id, LATE, 0)]
        ).coalesce(1)
        sinks.append_idempotent(batch_df, target, f"stream-{batch_id}")

    for batch_id in range(11):
        append_batch(batch_id)
    assert len(target.stored_partitions()) == 3 * partitions_per_load
    ferry.fold_loads(target)
    for batch_id in (0, 9, 10):
        append_batch(batch_id)
    assert len(target.stored_partitions()) == partitions_per_load
    assert ids(target) == sorted([*range(11)] * 2)
