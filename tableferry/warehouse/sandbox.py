"""An isolated workspace for the tables, views and files created by a single job run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tableferry import CatalogTable, FileTable, Partitioning, storage
from tableferry.functions.partitions import PARTITION
from tableferry.functions.sqltext import literal
from tableferry.warehouse.tables import source_table


class Sandbox:
    """A per-run catalog schema and shared folder. The folder lasts until the application exits."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir
        self._run = storage.generate_unique_id()
        self._folder = storage.create_scratch_folder(spark, "sandbox")

    def source(self, name: str) -> FileTable:
        """Return a warehouse source table for read-only use."""
        return source_table(self.spark, self._data_dir, name)

    def view(self, name: str, df: DataFrame) -> str:
        """Register ``df`` as a temp view and return the view name, suffixed with the run ID."""
        df.createTempView(f"{name}_{self._run}")
        return f"{name}_{self._run}"

    def views(self, *names: str) -> dict[str, str]:
        """Register warehouse tables as temp views and return a table-to-view name mapping."""
        return {name: self.view(name, self.source(name).read()) for name in names}

    def path(self, name: str) -> str:
        """Return a path inside this run's scratch folder."""
        return f"{self._folder.path}/{name}"

    def new_schema(self, name: str) -> str:
        """Create a catalog schema and return its name, suffixed with the run ID."""
        schema = f"{name}_{self._run}"
        self.spark.sql(f"CREATE SCHEMA {schema} LOCATION {literal(self.path(schema))}")
        return schema

    def table(self, name: str) -> CatalogTable:
        """Return a reference to a table in the sandbox schema without creating the table."""
        return CatalogTable(self.spark, f"{self._schema}.{name}")

    def replica(self, partitioning: Partitioning | None = None) -> CatalogTable:
        """Create a target table initialized with the schema and data of ``trades_replica``."""
        return self.table("replica").create_as(
            self.source("trades_replica").read(), partitioning
        )

    @cached_property
    def _schema(self) -> str:
        return self.new_schema("sandbox")


def read_with_partition_names(table: CatalogTable, level: str = PARTITION) -> DataFrame:
    """Read a table with each row's stored partition or subpartition name as the first column."""
    return table.read_labelled().select(level, *table.schema.names)
