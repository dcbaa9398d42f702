"""Sinks that write streaming micro-batches to catalog tables."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tableferry import storage
from tableferry.errors import OptionError
from tableferry.frames import columns, first_matching_label
from tableferry.functions.partitions import PartitionSet
from tableferry.operators.merge import require_partition_determined_by_key
from tableferry.sources import CatalogTable

LOAD_ID = "load_id"
FOLD_BATCHES = 10

_LOAD_ID_PATTERN = re.compile(r"(?P<stream>.+)-(?P<batch>[0-9]+)")
# This prefix plus a stream ID names the table property that stores the last compacted batch ID.
_COMPACTED_PREFIX = "tableferry.folded."


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval``, such as ``"5 minutes"``, the query processes all available data and
    stops. Restarting with the same ``progress`` directory resumes from that checkpoint.
    """

    progress: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``batch_handler`` with a load ID that is stable across replays."""
        spark = stream.sparkSession

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with each new checkpoint location, so prefix them with the stream ID.
            stream_id = json.loads(
                storage.read_bytes(spark, f"{self.progress}/metadata")
            )["id"]
            batch_handler(batch_df, f"{stream_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).trigger(**trigger)
        return writer.foreachBatch(handle_batch).start(checkpointLocation=self.progress)


def require_partitioned_by_load(target: CatalogTable) -> None:
    """Raise ``OptionError`` unless ``load_id`` is the target's last partition column."""
    if target.partitioning is None or target.partitioning.columns[-1] != LOAD_ID:
        raise OptionError(
            f"{target.name} must have {LOAD_ID} as its last partition column"
        )


def append_idempotent(df: DataFrame, target: CatalogTable, load_id: str) -> None:
    """Append rows as the partitions for ``load_id``. Replaying a load leaves the data unchanged.

    Every tenth batch compacts the last ten, every hundredth the last hundred, and so on. Both the
    number of stored loads and the write amplification therefore grow logarithmically over time.
    """
    require_partitioned_by_load(target)
    load_match = _LOAD_ID_PATTERN.fullmatch(load_id)
    stream_id, batch_id = (
        (load_match["stream"], int(load_match["batch"])) if load_match else (load_id, 0)
    )
    if batch_id <= int(target.properties().get(_COMPACTED_PREFIX + stream_id, -1)):
        return
    target.publish(
        target.stage(df.withColumn(LOAD_ID, F.lit(load_id)), keep_others=True)
    )
    batches_to_compact = 1
    while (batch_id + 1) % (batches_to_compact * FOLD_BATCHES) == 0:
        batches_to_compact *= FOLD_BATCHES
    if batches_to_compact > 1:
        fold_loads(target, stream_id, first_batch=batch_id + 1 - batches_to_compact)


def fold_loads(
    target: CatalogTable, stream: str | None = None, first_batch: int = 0
) -> None:
    """Compact the loads of each stream, or only of ``stream``, into that stream's latest load.

    The last compacted batch ID is stored in a table property, so replays of compacted batches are
    skipped. Call this only while no stream is writing to the table.
    """
    require_partitioned_by_load(target)
    target.recover()
    level = target.partitioning.levels[-1]
    partitions_to_compact = []
    latest_batch_ids = {}
    for partition in target.stored_partitions():
        # Stored subpartition names are prefixed with the name of their calendar partition.
        prefix = f"{partition.values[0]}_" if target.partitioning.by_calendar else ""
        load_match = _LOAD_ID_PATTERN.fullmatch(
            (partition.values[-1] or "").removeprefix(prefix)
        )
        if (
            load_match
            and stream in (None, load_match["stream"])
            and int(load_match["batch"]) >= first_batch
        ):
            partitions_to_compact.append(target.name_of(partition, level))
            latest_batch_ids[load_match["stream"]] = max(
                int(load_match["batch"]), latest_batch_ids.get(load_match["stream"], 0)
            )
    if not partitions_to_compact:
        return
    target.set_properties(
        {
            _COMPACTED_PREFIX + stream_id: str(batch_id)
            for stream_id, batch_id in latest_batch_ids.items()
        }
    )
    source_partitions = PartitionSet.named(partitions_to_compact, level)
    load_id = first_matching_label(
        (
            F.regexp_replace(LOAD_ID, "-[0-9]+$", "") == stream_id,
            f"{stream_id}-{batch_id}",
        )
        for stream_id, batch_id in latest_batch_ids.items()
    )
    compacted_df = target.read(source_partitions).withColumn(LOAD_ID, load_id)
    affected_partitions = PartitionSet.named(
        [*partitions_to_compact, *target.partitions_of(compacted_df).names], level
    )
    staged = target.stage(target.regroup(compacted_df), affected_partitions)
    target.publish(staged)
    target.drop_emptied(staged)


def upsert_by_key(
    df: DataFrame,
    target: CatalogTable,
    key: Sequence[str],
    rank_cols: Sequence[str],
    min_cols: Sequence[str] = (),
) -> None:
    """Upsert rows into a target with one row per key, rewriting only the affected partitions.

    Each key keeps the ``rank_cols`` values of its highest-ranking row, comparing those columns in
    order with nulls lowest. Each of ``min_cols`` independently keeps its minimum. The result is
    unaffected by row order or duplicates.
    """
    require_partition_determined_by_key(target, key)
    affected_partitions = target.partitions_of(df)
    merged_df = (
        target.read(affected_partitions)
        .unionByName(df.select(columns(target.schema.names)))
        .groupBy(columns(key))
        .agg(
            F.max(F.struct(columns(rank_cols))).alias("_greatest"),
            *[F.min(col).alias(name) for name, col in zip(min_cols, columns(min_cols))],
        )
    )
    target.rewrite(
        target.regroup(merged_df.select(*columns([*key, *min_cols]), "_greatest.*")),
        affected_partitions,
    )
