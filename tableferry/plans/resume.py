"""Resumable table copies with per-partition checkpoints."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tableferry import storage
from tableferry.functions.partitions import PARTITION, Partition
from tableferry.operators.matching import Match, match_columns
from tableferry.operators.selection import find_partitions
from tableferry.sources import CatalogTable, Table
from tableferry.sources.catalog import StagedRows

log = logging.getLogger(__name__)


class Progress:
    """Durable checkpoint state for a copy: one small file per attempt and per finished partition."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self._spark = spark
        self._attempts = f"{checkpoint_dir}/attempts"
        self._finished = f"{checkpoint_dir}/finished"

    def begin_attempt(self) -> int:
        """Record the start of a new attempt and return its 1-based number."""
        attempt = len(storage.list_names(self._spark, self._attempts)) + 1
        storage.write_bytes(self._spark, f"{self._attempts}/{attempt}", b"")
        storage.make_folder(self._spark, self._finished)
        return attempt

    def record(self, partition: str | None, attempt: int) -> None:
        """Checkpoint a finished partition. The file is hidden from readers until fully written."""
        filename = f"{storage.generate_unique_id()}.json"
        payload = json.dumps({PARTITION: partition, "attempt": attempt}).encode()
        storage.write_bytes(self._spark, f"{self._finished}/_{filename}", payload)
        storage.move(
            self._spark, f"{self._finished}/_{filename}", f"{self._finished}/{filename}"
        )

    def finished(self) -> DataFrame:
        """Return each finished ``partition_name`` with the ``attempt`` that recorded it."""
        return self._spark.read.json(
            self._finished, schema=f"{PARTITION} STRING, attempt INT"
        )


def copy_resumable(
    source: Table,
    target: CatalogTable,
    progress: Progress,
    *,
    partitions_per_write: int = 20,
    match: Match | str = Match.STRICT,
    on_written: Callable[[Partition], None] | None = None,
) -> list[str | None]:
    """Copy the partitions that are not yet checkpointed, oldest first, and return their names.

    Each Spark job stages a batch of partitions, which improves cluster utilization and reduces
    source scans. Partitions are then published and checkpointed individually. Publishing overwrites
    the target partition of the same name, so retrying one that was written but not checkpointed
    creates no duplicates. ``on_written`` is called after publishing and before checkpointing.
    """
    mapping = match_columns(source.schema, target.schema, match)
    attempt = progress.begin_attempt()
    finished = {row[PARTITION] for row in progress.finished().collect()}
    partitions = find_partitions(source)
    pending = [name for name in partitions.names if name not in finished]
    log.info(
        "%s: attempt %d has %d partitions to copy", target.name, attempt, len(pending)
    )

    for batch_names in batched(pending, partitions_per_write):
        batch = partitions.only(batch_names)
        staged = target.stage(mapping.apply(source.read(batch)), batch)
        for name in batch_names:
            to_publish = {
                x for x in staged.filled | staged.replaced if target.name_of(x) == name
            }
            target.publish(
                StagedRows(
                    staged.folder,
                    staged.filled & to_publish,
                    staged.replaced & to_publish,
                )
            )
            if on_written is not None:
                on_written(batch.only([name]).members[0])
            progress.record(name, attempt)
    return pending
