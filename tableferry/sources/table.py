"""Storage-independent interfaces for source and target tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import AbstractContextManager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import OptionError
from tableferry.frames import Condition, columns
from tableferry.functions.partitions import PARTITION, Partitioning, PartitionSet
from tableferry.functions.sqltext import strip_trailing_semicolon
from tableferry.storage import generate_unique_id


class Table(ABC):
    """A named dataset that can be read in full or by partition.

    A table can have a ``partitioning`` without being physically partitioned, in which case its
    partition names are derived at read time. Only file-backed tables have a ``file_format``.
    """

    spark: SparkSession
    name: str
    partitioning: Partitioning | None = None
    file_format: str | None = None
    has_one_reader: bool = False

    @abstractmethod
    def _scan(self) -> DataFrame:
        """Return all rows, without derived partition columns."""

    @property
    def schema(self) -> StructType:
        return self._scan().schema

    def read(self, partitions: PartitionSet | None = None) -> DataFrame:
        """Read the given partitions, or the whole table."""
        if partitions is None:
            return self._scan()
        return self.read_labelled(partitions).select(columns(self.schema.names))

    def read_labelled(self, partitions: PartitionSet | None = None) -> DataFrame:
        """Like ``read``, with the partition and subpartition name columns appended."""
        partitioning = self.require_partitioning(
            partitions.level if partitions else PARTITION
        )
        if partitions is None:
            return partitioning.label(self._scan())
        filtered_df = self._scan().where(partitions.by_value(partitioning))
        return partitioning.label(filtered_df).where(partitions.by_name())

    def count(self) -> int:
        """Return the row count."""
        return self._scan().count()

    def partition_values(self, level: str, partition_filter: Column) -> DataFrame:
        """Return all partition key values for the matching partitions, as cheaply as possible.

        ``partition_filter`` is a predicate on partition names. The result may include duplicates,
        extra columns and values from other partitions.
        """
        return self._scan()

    def require_partitioning(self, level: str = PARTITION) -> Partitioning:
        """Return the table's partitioning, or fail if it does not include ``level``."""
        if self.partitioning is None or level not in self.partitioning.levels:
            raise OptionError(f"{self.name} has no {level.removesuffix('_name')}s")
        return self.partitioning


class Target(Table):
    """A writable table. Input DataFrames must already match its schema."""

    def regroup(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by this table's partitioning, if any, before writing."""
        return self.partitioning.regroup(df) if self.partitioning else df

    @abstractmethod
    def create(self, schema: StructType) -> Self:
        """Create an empty table; fail if it already exists."""

    @abstractmethod
    def creating(self, schema: StructType) -> AbstractContextManager[None]:
        """Create the table for an initial load in a ``with`` block, and drop it on failure."""

    def recover(self) -> None:
        """Roll back partial changes from an interrupted load. Called before every write."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""

    @abstractmethod
    def replace(
        self,
        df: DataFrame,
        partitions: PartitionSet | None = None,
        where: Condition | None = None,
    ) -> int:
        """Overwrite the rows in ``partitions`` that match ``where`` with ``df``.

        If neither is given, the whole table is overwritten. Existing rows are preserved if the load
        fails. Returns the number of new rows.
        """


def generate_staging_name(target_name: str) -> str:
    """Generate a unique staging table name in the same schema as the target."""
    schema_name, separator, _ = target_name.rpartition(".")
    return f"{schema_name}{separator}staging_{generate_unique_id()}"


class View(Table):
    """A DataFrame wrapped as the source of a copy or export."""

    def __init__(
        self,
        df: DataFrame,
        name: str = "view",
        partitioning: Partitioning | None = None,
    ):
        self.spark = df.sparkSession
        self.name = name
        self.partitioning = partitioning
        self._rows = df

    @classmethod
    def of_query(
        cls,
        spark: SparkSession,
        sql: str,
        parameters: Mapping[str, object] | None = None,
    ) -> View:
        """Create a view from a Spark SQL query.

        Use ``:name`` for values and ``IDENTIFIER(:name)`` for tables.
        """
        return cls(
            spark.sql(strip_trailing_semicolon(sql), args=dict(parameters or {})),
            "query",
        )

    def _scan(self) -> DataFrame:
        return self._rows
