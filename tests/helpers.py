"""Test helpers for building inputs and comparing outputs."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

import tableferry as ferry
from tableferry.frames import create_local_df


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    return create_local_df(spark, rows, ferry.declare(schema_ddl))


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(tuple(row) for row in df.collect())


def ids(table) -> list:
    """Return the sorted values of a table's first column."""
    return sorted(row[0] for row in table.read().collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_equals_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, types and rows (including duplicates) match a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = Counter(connection.execute(sql).fetchall())
    type_map = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    assert df.dtypes == [
        (name, type_map.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    actual = to_multiset(df)
    unexpected = actual - expected
    missing = expected - actual
    assert (unexpected.most_common(3), missing.most_common(3)) == ([], [])
