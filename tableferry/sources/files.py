"""Tables backed by a file or directory and not registered in a catalog."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from pathlib import PurePosixPath
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry import storage
from tableferry.errors import OptionError, TargetExistsError
from tableferry.frames import Condition, ObservedMetrics, create_local_df
from tableferry.functions.partitions import Partitioning, PartitionSet
from tableferry.functions.schemas import with_lengths
from tableferry.sources.table import Target


class FileTable(Target):
    """A path-based table in a self-describing format, such as Parquet or ORC.

    ``lengths`` gives the declared lengths of string columns, which the files do not store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        lengths: Mapping[str, int] | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.name = PurePosixPath(path).stem
        self.path = path
        self.partitioning = partitioning
        self.file_format = file_format
        self._lengths = lengths or {}

    @cached_property
    def schema(self) -> StructType:
        file_schema = self.spark.read.load(self.path, format=self.file_format).schema
        return with_lengths(file_schema, self._lengths)

    def _scan(self) -> DataFrame:
        return self.spark.read.load(
            self.path, format=self.file_format, schema=self.schema
        )

    def create(self, schema: StructType) -> Self:
        with self.creating(schema):
            self.append(create_local_df(self.spark, [], schema))
        return self

    @contextmanager
    def creating(self, schema: StructType) -> Iterator[None]:
        """Prepare an initial load. The table exists only as files, so failure needs no rollback."""
        if any(
            not name.startswith("_")
            for name in storage.list_names(self.spark, self.path)
        ):
            raise TargetExistsError(f"{self.path} exists already")
        self.schema = schema
        yield

    def append(self, df: DataFrame) -> int:
        if any("=" in name for name in storage.list_names(self.spark, self.path)):
            raise OptionError(
                f"{self.path} has partition folders; load it as a catalog table"
            )
        metrics = ObservedMetrics(df)
        metrics.rows.write.save(self.path, format=self.file_format, mode="append")
        return metrics.row_count

    def replace(
        self,
        df: DataFrame,
        partitions: PartitionSet | None = None,
        where: Condition | None = None,
    ) -> int:
        raise OptionError(
            f"rows in the bare folder {self.path} cannot be replaced without risking their loss; "
            "register it as a catalog table"
        )
