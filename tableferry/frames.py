"""Shared DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.sqltext import literal

Condition = str | Column

# This many rows of keys and numeric values use tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 500_000


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL so that it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the columns with exactly these names."""
    return [column(name) for name in names]


def constant(value: object) -> Column:
    """Like ``F.lit``, but supports years before 1000 and keeps naive timestamps naive."""
    return F.expr(literal(value)) if isinstance(value, date) else F.lit(value)


def to_column(value: str | Column) -> Column:
    """Convert a SQL expression string to a Column. Columns are returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def holds(condition: Condition) -> Column:
    """Return the condition as a boolean column, treating null as false."""
    return F.coalesce(to_column(condition), F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, in a balanced tree that stays shallow for thousands of them."""
    conditions = list(conditions) or [F.lit(False)]
    middle = len(conditions) // 2
    return (
        any_of(conditions[:middle]) | any_of(conditions[middle:])
        if middle
        else conditions[0]
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def first_matching_label(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first true condition, or null."""
    labels = [F.when(condition, label) for condition, label in cases]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def prevent_inlining(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Predicate pushdown moves a filter below a projection by duplicating the projected expressions
    at every reference. Spark does not push a filter below a generator that it depends on.
    """
    return F.explode(F.array(value))


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count unless ``row_count`` gives an upper bound, so ``df`` should be cheap to reread.
    """
    row_count = df.count() if row_count is None else row_count
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def aggregate_to_rows(
    df: DataFrame | GroupedData, aggregations: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per mapping of named aggregates in a single pass, per group if grouped."""
    structs = [
        F.struct([expr.alias(name) for name, expr in exprs.items()])
        for exprs in aggregations
    ]
    return df.agg(F.array(structs).alias("results")).select(F.inline("results"))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size from tuples, without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    values_by_column = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values_by_column), schema)


class ObservedMetrics:
    """Metrics collected while ``self.rows`` is written, without an extra pass over the data.

    Attach this after the last shuffle. Spark counts each task in the final stage once regardless
    of retries, but does not guarantee this for earlier stages.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        self._observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        self.rows = df.observe(
            self._observation, F.count("*").alias("row_count"), *metric_exprs
        )

    def __getitem__(self, name: str):
        return self._observation.get[name]

    @property
    def row_count(self) -> int:
        return self["row_count"]
