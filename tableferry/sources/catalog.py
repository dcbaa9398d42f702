"""File-backed tables in Spark's catalog.

Overwrites run in two steps. The new rows are first written to a staging table in a new directory
under ``_versions``. Only then is the table, or each affected partition, pointed at its new location
with ``ALTER TABLE ... SET LOCATION``. As a result, a failed load changes nothing, a table can be
rewritten from its own data in one pass, and in-flight readers keep their files.

Partition locations are updated one at a time, so the previous locations are first saved to an undo
log. A failed update is rolled back immediately; if the job is killed, the next write rolls it back.
Only reads during that window see a mix of old and new data.
Superseded files are never deleted here; ``superseded_files`` lists them.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Self
from urllib.parse import unquote

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry import storage
from tableferry.concurrency import run_concurrently
from tableferry.errors import TargetExistsError, PartitionMismatchError
from tableferry.frames import (
    Condition,
    ObservedMetrics,
    columns,
    to_column,
    holds,
    quoted,
    create_local_df,
)
from tableferry.functions.partitions import PARTITION, Partitioning, PartitionSet
from tableferry.functions.sqltext import literal
from tableferry.sources.table import Target, generate_staging_name

log = logging.getLogger(__name__)

VERSIONS = "_versions"

# Metadata key on the partition column that stores the partitioning spec used to derive it.
_PARTITIONING_KEY = "partitioning"
# Spark's directory name for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# While partition locations are being updated, a table property names the new version. An undo log
# in that version's directory lists the previous locations.
_UNDO = "tableferry.undo"
_UNDO_NOTE = "_undo.json"
# Marker file for a directory that has been transferred to another table.
_COMMIT_MARKER = "_handed_over"

# Each catalog request covers a single partition, so several are sent concurrently.
_CATALOG_WORKERS = 8


@dataclass(frozen=True)
class StoredPartition:
    """A partition as listed in the catalog, such as ``partition_name=NOV_241``."""

    folder: str

    @property
    def values(self) -> list[str | None]:
        raw_values = [segment.split("=", 1)[1] for segment in self.folder.split("/")]
        return [
            None if raw == _HIVE_DEFAULT_PARTITION else unquote(raw)
            for raw in raw_values
        ]


@dataclass(frozen=True)
class StagedRows:
    """Data that is fully written but not yet published to its table.

    ``filled`` holds the partitions with staged rows, ``replaced`` the existing ones to overwrite.
    """

    folder: str
    filled: frozenset[StoredPartition]
    replaced: frozenset[StoredPartition]


class CatalogTable(Target):
    """A table named ``schema.table``. Its columns and partitioning are read from the catalog."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(
        self,
        schema: StructType,
        partitioning: Partitioning | None = None,
        location: str | None = None,
    ) -> Self:
        """Create an empty Parquet table; fail if it already exists."""
        if partitioning is not None:
            return self.create_as(
                create_local_df(self.spark, [], schema), partitioning, location
            )
        create = partial(
            self.spark.catalog.createTable, self.name, source="parquet", schema=schema
        )
        return self._create_at(location, create)

    @contextmanager
    def creating(self, schema: StructType) -> Iterator[None]:
        self.create(schema)
        try:
            yield
        except Exception:
            self.spark.sql(f"DROP TABLE {self.name}")
            self.__dict__ = vars(CatalogTable(self.spark, self.name))
            raise

    def create_as(
        self,
        df: DataFrame,
        partitioning: Partitioning | None = None,
        location: str | None = None,
        **file_options: str,
    ) -> Self:
        """Create a Parquet table from a DataFrame; fail if it already exists."""
        partition_cols = partitioning.columns if partitioning else None
        if partitioning and partitioning.by_calendar:
            spec_json = json.dumps(asdict(partitioning), default=str)
            df = partitioning.label(df).withMetadata(
                PARTITION, {_PARTITIONING_KEY: spec_json}
            )
            partition_cols = partitioning.levels
        save = partial(
            df.write.saveAsTable, self.name, "parquet", partitionBy=partition_cols
        )
        return self._create_at(location, partial(save, **file_options))

    def create_like(self, source: CatalogTable, location: str | None = None) -> Self:
        """Create an empty table with the definition of ``source``; fail if it already exists."""
        self._require_absent()
        location_clause = f" LOCATION {literal(location)}" if location else ""
        self.spark.sql(f"CREATE TABLE {self.name} LIKE {source.name}{location_clause}")
        self.partition_columns = source.partition_columns
        return self

    def set_compression(self, codec: str) -> None:
        """Set the compression codec for subsequent writes."""
        self._alter(f"SET SERDEPROPERTIES ('compression' = {literal(codec)})")

    @cached_property
    def partition_columns(self) -> list[str]:
        """The columns that the table is physically partitioned by."""
        return self._describe().get("partition_columns", [])

    @cached_property
    def file_format(self) -> str:
        return self._describe()["provider"].lower()

    @cached_property
    def is_external(self) -> bool:
        """Whether the table is external, meaning that dropping it does not delete its files."""
        return self._describe()["type"] == "EXTERNAL"

    @cached_property
    def partitioning(self) -> Partitioning | None:
        if not self.partition_columns:
            return None
        spec_json = self._stored_schema[self.partition_columns[0]].metadata.get(
            _PARTITIONING_KEY
        )
        if spec_json is None:
            return Partitioning("value", *self.partition_columns[:2])
        return Partitioning(**json.loads(spec_json))

    @property
    def schema(self) -> StructType:
        is_derived = self.partitioning is not None and self.partitioning.by_calendar
        derived_cols = self.partition_columns if is_derived else []
        return StructType(
            [field for field in self._stored_schema if field.name not in derived_cols]
        )

    def read_labelled(self, partitions: PartitionSet | None = None) -> DataFrame:
        partitioning = self.require_partitioning(
            partitions.level if partitions else PARTITION
        )
        df = self._stored_rows()
        if not partitioning.by_calendar:
            df = partitioning.label(df)
        return df if partitions is None else df.where(partitions.by_name())

    def stored_partitions(
        self, partitions: PartitionSet | None = None
    ) -> set[StoredPartition]:
        """Return catalog entries for the given partitions (default: all), including empty ones."""
        if not self.partition_columns:
            return set()
        if partitions is None:
            return self._listed([""])
        if partitions.level == PARTITION:
            key = self.partition_columns[0]
        elif self.require_partitioning(partitions.level).by_calendar:
            key = self.partition_columns[1]
        else:
            # These subpartition names concatenate two values, so the catalog cannot look them up.
            return self._among(self._listed([""]), partitions)
        return self._listed(
            f"PARTITION ({quoted(key)} = {literal(x)})" for x in partitions.names
        )

    def name_of(self, partition: StoredPartition, level: str = PARTITION) -> str | None:
        """Return the logical partition or subpartition name of a catalog partition."""
        partitioning = self.require_partitioning(level)
        if level == PARTITION:
            return partition.values[0]
        if partitioning.by_calendar:
            return partition.values[1]
        return "_".join(value for value in partition.values[:2] if value is not None)

    def partition_values(self, level: str, partition_filter: Column) -> DataFrame:
        return self.read_labelled().where(partition_filter)

    def partitions_of(self, df: DataFrame) -> PartitionSet | None:
        """Return the leaf partitions that ``df`` maps to, or None if the table is unpartitioned."""
        if self.partitioning is None:
            return None
        level = self.partitioning.levels[-1]
        partition_rows = self.partitioning.label(df).select(level).distinct().collect()
        return PartitionSet.named([row[level] for row in partition_rows], level)

    def location(self, values: Sequence[str | None] = ()) -> str:
        """Return the location of the table, or of the partition with the given values."""
        return self._describe(values)["location"]

    def set_location(self, location: str, values: Sequence[str | None] = ()) -> None:
        """Set the location of the table, or of the partition with the given values."""
        self._alter(f"{self._clause(values)} SET LOCATION {literal(location)}")

    def fresh_folder(self) -> storage.ManagedFolder:
        """Create a directory for a new version of the table's data."""
        return storage.ManagedFolder(self.spark, f"{self._home()}/{VERSIONS}", "load")

    def hand_over(self, location: str) -> None:
        """Mark one of this table's directories as transferred to another table."""
        storage.write_bytes(self.spark, f"{location}/{_COMMIT_MARKER}", b"")

    def superseded_files(self) -> list[str]:
        """List unreferenced data files under the table's root directory, for a retention job.

        Run this between loads, because an in-progress load's files are not yet referenced.
        Directories that an exchange has ever transferred to another table are excluded.
        """
        self.recover()
        root_dir = self._home()
        versions = storage.list_names(self.spark, f"{root_dir}/{VERSIONS}")
        data_dirs = [root_dir, *[f"{root_dir}/{VERSIONS}/{name}" for name in versions]]
        files_df = self.spark.read.load(
            data_dirs, format="binaryFile", recursiveFileLookup=True
        )
        unreferenced = set(files_df.inputFiles()) - set(self.read().inputFiles())
        parent_dirs = {path.rpartition("/")[0] for path in unreferenced}
        owned_dirs = {
            x
            for x in parent_dirs
            if not storage.exists(self.spark, f"{unquote(x)}/{_COMMIT_MARKER}")
        }
        return sorted(
            path for path in unreferenced if path.rpartition("/")[0] in owned_dirs
        )

    def add_partitions(
        self, locations: Iterable[tuple[Sequence[str | None], str]]
    ) -> None:
        """Register new partitions from ``(partition values, location)`` pairs."""
        clauses = [
            f"{self._clause(values)} LOCATION {literal(path)}"
            for values, path in locations
        ]
        if clauses:
            self._alter(f"ADD {' '.join(clauses)}")

    def append(self, df: DataFrame) -> int:
        self.recover()
        metrics = ObservedMetrics(df)
        self._insert(metrics.rows)
        return metrics.row_count

    def replace(
        self,
        df: DataFrame,
        partitions: PartitionSet | None = None,
        where: Condition | None = None,
    ) -> int:
        """Overwrite the rows in ``partitions`` that match ``where`` with ``df``.

        If only ``where`` is given, only partitions with deleted or inserted rows are rewritten.
        """
        if where is not None and partitions is None:
            self.recover()
            partitions = self.partitions_of(
                df.unionByName(self.read().where(to_column(where)))
            )
        metrics = ObservedMetrics(df)
        output_df = metrics.rows
        if where is not None:
            output_df = output_df.unionByName(
                self.read(partitions).where(~holds(where))
            )
        self.rewrite(output_df, partitions)
        return metrics.row_count

    def rewrite(self, df: DataFrame, partitions: PartitionSet | None = None) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        self.publish(self.stage(df, partitions))

    def stage(
        self,
        df: DataFrame,
        partitions: PartitionSet | None = None,
        validate: Callable[[CatalogTable], None] | None = None,
        keep_others: bool = False,
    ) -> StagedRows:
        """Write new data for the given partitions, or the whole table, without publishing it.

        A selected partition with no new rows is staged as empty, or skipped with ``keep_others``.
        ``validate`` receives the loaded staging table and can abort the load by raising an error.
        """
        self.recover()
        version_dir = self.fresh_folder()
        staging = CatalogTable(
            self.spark, generate_staging_name(self.name)
        ).create_like(self, version_dir.path)
        try:
            staging._insert(df)
            written = staging.stored_partitions()
            if unexpected := written - self._among(written, partitions):
                unexpected_dirs = sorted(part.folder for part in unexpected)
                raise PartitionMismatchError(
                    f"rows for {self.name} also fall into {unexpected_dirs}"
                )
            if validate is not None:
                validate(staging)
            if keep_others:
                replaced = self._listed(self._clause(part.values) for part in written)
            else:
                replaced = self.stored_partitions(partitions)
            for part in replaced - written:
                storage.make_folder(self.spark, f"{version_dir.path}/{part.folder}")
            return StagedRows(version_dir.path, frozenset(written), frozenset(replaced))
        except Exception:
            version_dir.remove()
            raise
        finally:
            # The staging table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE {staging.name}")

    def publish(self, staged: StagedRows) -> None:
        """Point the table or its partitions at the staged data, rolling back on failure."""
        if not self.partition_columns:
            self.set_location(staged.folder)
            return
        added = list(staged.filled - staged.replaced)
        replaced = list(staged.replaced)
        old_locations = self._for_each(
            lambda part: self.location(part.values), replaced
        )
        undo_log = {
            "added": [part.folder for part in added],
            "replaced": {
                part.folder: location for part, location in zip(replaced, old_locations)
            },
        }
        storage.write_bytes(
            self.spark, f"{staged.folder}/{_UNDO_NOTE}", json.dumps(undo_log).encode()
        )
        self.set_properties({_UNDO: staged.folder.rpartition("/")[2]})
        try:
            self._switch(
                {part.folder: f"{staged.folder}/{part.folder}" for part in replaced}
            )
            self.add_partitions(
                (part.values, f"{staged.folder}/{part.folder}") for part in added
            )
            self._alter(f"UNSET TBLPROPERTIES ({literal(_UNDO)})")
        except Exception:
            self.recover()
            raise

    def drop_emptied(self, published: StagedRows) -> None:
        """Drop the partitions that a published load left empty from the catalog.

        Partitions with old files at their default location stay registered; otherwise an append
        would make those files visible again.
        """
        table_dir = self.location()
        emptied = published.replaced - published.filled
        retained = {
            x for x in emptied if storage.exists(self.spark, f"{table_dir}/{x.folder}")
        }
        self._drop_partitions(emptied - retained)

    def recover(self) -> None:
        """Roll back the partition changes of an interrupted publish, if any."""
        version = self.partition_columns and self.properties().get(_UNDO)
        if not version:
            return
        log.warning("%s: undoing an interrupted load", self.name)
        path = f"{self._home()}/{VERSIONS}/{version}/{_UNDO_NOTE}"
        undo_log = json.loads(storage.read_bytes(self.spark, path))
        added = self._listed(
            self._clause(StoredPartition(name).values) for name in undo_log["added"]
        )
        # Dropping a partition may delete its directory, so point each at a new, empty one first.
        empty_dir = self.fresh_folder().path
        self._switch(
            undo_log["replaced"]
            | {part.folder: f"{empty_dir}/{part.folder}" for part in added}
        )
        self._drop_partitions(added)
        self._alter(f"UNSET TBLPROPERTIES ({literal(_UNDO)})")

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def set_properties(self, properties: dict[str, str]) -> None:
        """Set table properties in a single statement."""
        pairs = (
            f"{literal(name)} = {literal(value)}" for name, value in properties.items()
        )
        self._alter(f"SET TBLPROPERTIES ({', '.join(pairs)})")

    def _switch(self, locations: dict[str, str]) -> None:
        def update_location(name: str) -> None:
            self.set_location(locations[name], StoredPartition(name).values)

        self._for_each(update_location, locations)

    def _drop_partitions(self, partitions: Iterable[StoredPartition]) -> None:
        if clauses := [self._clause(part.values) for part in partitions]:
            self._alter(f"DROP IF EXISTS {', '.join(clauses)}")

    def _listed(self, clauses: Iterable[str]) -> set[StoredPartition]:
        def show_partitions(clause: str) -> list:
            return self.spark.sql(f"SHOW PARTITIONS {self.name} {clause}").collect()

        return {
            StoredPartition(row[0])
            for rows in self._for_each(show_partitions, clauses)
            for row in rows
        }

    def _for_each(self, func: Callable, items: Iterable) -> list:
        requests = [partial(func, item) for item in items]
        return list(
            run_concurrently(
                self.spark, requests, max(1, min(len(requests), _CATALOG_WORKERS))
            )
        )

    def _among(
        self, candidates: Iterable[StoredPartition], partitions: PartitionSet | None
    ) -> set[StoredPartition]:
        if partitions is None:
            return set(candidates)
        self.require_partitioning(partitions.level)
        names = set(partitions.names)
        return {
            part for part in candidates if self.name_of(part, partitions.level) in names
        }

    def _scan(self) -> DataFrame:
        return self._stored_rows().select(columns(self.schema.names))

    def _home(self) -> str:
        return self.location().split(f"/{VERSIONS}/")[0]

    def _stored_rows(self) -> DataFrame:
        # Another session (e.g. a streaming query's) may have changed locations since the last read.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    @cached_property
    def _stored_schema(self) -> StructType:
        return self.spark.table(self.name).schema

    def _insert(self, df: DataFrame) -> None:
        if self.partitioning is not None and self.partitioning.by_calendar:
            df = self.partitioning.label(df)
        df.select(columns(self._stored_schema.names)).write.insertInto(self.name)

    def _create_at(self, location: str | None, create: Callable) -> Self:
        """Create the table, falling back to a new version directory if its location exists.

        A dropped table with the same name may have left superseded files there.
        """
        self._require_absent()
        try:
            create(**({"path": location} if location else {}))
        except SparkRuntimeException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            root_dir = error.getMessageParameters()["location"].strip("'")
            create(
                path=storage.ManagedFolder(
                    self.spark, f"{root_dir}/{VERSIONS}", "load"
                ).path
            )
        return self

    def _require_absent(self) -> None:
        if self.exists():
            raise TargetExistsError(f"table {self.name} exists already")

    def _clause(self, values: Sequence[str | None]) -> str:
        if not values:
            return ""
        pairs = zip(self.partition_columns, values)
        assignments = ", ".join(
            f"{quoted(name)} = {literal(value)}" for name, value in pairs
        )
        return f"PARTITION ({assignments})"

    def _describe(self, values: Sequence[str | None] = ()) -> dict:
        statement = (
            f"DESCRIBE TABLE EXTENDED {self.name} {self._clause(values)} AS JSON"
        )
        return json.loads(self.spark.sql(statement).collect()[0][0])

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
