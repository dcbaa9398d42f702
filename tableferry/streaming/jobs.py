"""Streaming jobs. Each function starts a stream and returns its query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry import storage
from tableferry.frames import Condition, column, columns, to_column
from tableferry.operators.matching import Match, match_columns
from tableferry.operators.merge import require_partition_determined_by_key
from tableferry.session import setting
from tableferry.sources import CatalogTable, Table
from tableferry.streaming.sinks import (
    LOAD_ID,
    StreamRun,
    append_idempotent,
    upsert_by_key,
    require_partitioned_by_load,
)
from tableferry.textfiles.formats import RecordFormat
from tableferry.textfiles.load import get_record_schema
from tableferry.textfiles.parsing import (
    BAD,
    BAD_FIELD,
    GOOD,
    parse_records,
    stored,
    select_typed_rows,
    filter_by_outcome,
)
from tableferry.textfiles.records import FILE_NAME, RECORD

REJECT_COLUMNS = (
    f"{FILE_NAME} STRING, {RECORD} STRING, {BAD_FIELD} STRING, {LOAD_ID} STRING"
)


def copy_stream(
    stream_df: DataFrame,
    target: CatalogTable,
    run: StreamRun,
    *,
    where: Condition | None = None,
    match: Match | str = Match.STRICT,
) -> StreamingQuery:
    """Append a stream's rows to a target whose last partition column is ``load_id``."""
    require_partitioned_by_load(target)
    if where is not None:
        stream_df = stream_df.where(to_column(where))
    aligned_df = match_columns(stream_df.schema, target.schema, match).apply(stream_df)
    return run.start(
        aligned_df,
        lambda batch_df, load_id: append_idempotent(batch_df, target, load_id),
    )


def load_arriving_files(
    folder: str,
    record_format: RecordFormat,
    target: CatalogTable,
    rejects: CatalogTable,
    run: StreamRun,
    *,
    file_column: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Watch a landing directory and ingest each new file exactly once.

    Record fields map to the target's columns by position, excluding ``file_column`` and
    ``load_id``. Bad records go to ``rejects``, a table with the ``REJECT_COLUMNS`` schema. Both
    tables must be partitioned by ``load_id``.
    """
    require_partitioned_by_load(target)
    require_partitioned_by_load(rejects)
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = target.spark.readStream.option("maxFileAge", "36500d")
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    record_schema = get_record_schema(target, file_column, LOAD_ID)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        with stored(parse_records(batch_df, record_schema, record_format)) as parsed_df:
            append_idempotent(
                select_typed_rows(filter_by_outcome(parsed_df, GOOD), file_column),
                target,
                load_id,
            )
            append_idempotent(filter_by_outcome(parsed_df, BAD), rejects, load_id)

    return run.start(record_format.read(reader, folder), load_batch)


def keep_latest(
    stream_df: DataFrame,
    target: CatalogTable,
    run: StreamRun,
    *,
    key: Sequence[str],
    latest_by: Sequence[str],
    earliest: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Upsert a stream into the target, keeping the row with the highest ``latest_by`` per key.

    ``earliest`` maps target columns to stream columns; these hold the minimum value seen for the
    key instead. All state lives in the target table, so executors are stateless between batches.
    """
    require_partition_determined_by_key(target, key)
    earliest = earliest or {}
    value_cols = [
        name
        for name in target.schema.names
        if name not in (*key, *latest_by, *earliest)
    ]
    stream_df = stream_df.select(
        "*", *[column(source_col).alias(name) for name, source_col in earliest.items()]
    )
    aligned_df = match_columns(stream_df.schema, target.schema, Match.NAME).apply(
        stream_df
    )
    return run.start(
        aligned_df,
        lambda batch_df, _: upsert_by_key(
            batch_df, target, key, [*latest_by, *value_cols], list(earliest)
        ),
    )


def track_lag(
    stream_df: DataFrame,
    replica: Table,
    lag_table: CatalogTable,
    run: StreamRun,
    *,
    by: Sequence[str],
    created: str,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Track how far a replica lags behind a stream, using the replica's row counts at startup.

    ``lag_table`` has the ``by`` columns, then ``source_rows``, ``target_rows``, ``rows_behind`` and
    ``newest_created``. The streaming state holds one count per group, distributed over
    ``state_partitions`` partitions. Each micro-batch upserts only the groups it changed.
    """
    group_key = F.struct(columns(by)).alias("_group")
    replica_counts_df = storage.materialize(
        replica.read().groupBy(group_key).agg(F.count("*").alias("_copied"))
    )
    source_counts_df = stream_df.groupBy(columns(by)).agg(
        F.count("*").alias("source_rows"),
        F.max(column(created)).alias("newest_created"),
    )

    def upsert_lag(batch_df: DataFrame, _: str) -> None:
        lag_df = (
            batch_df.withColumn("_group", group_key)
            .join(replica_counts_df, "_group", "left")
            .withColumn("target_rows", F.coalesce("_copied", F.lit(0)))
            .withColumn("rows_behind", F.col("source_rows") - F.col("target_rows"))
        )
        # A group's count only increases, so the row with the highest count is the latest.
        metric_cols = ["source_rows", "newest_created", "target_rows", "rows_behind"]
        upsert_by_key(lag_df, lag_table, by, metric_cols)

    # Spark opens one state store per shuffle partition, which can mean thousands on a large cluster.
    with setting(
        stream_df.sparkSession, "spark.sql.shuffle.partitions", str(state_partitions)
    ):
        return run.start(source_counts_df, upsert_lag, mode="update")
