"""Plan a full database copy from column inventories, without reading any table data.

An inventory has one row per column, with ``db_name``, ``owner_name``, ``table_name``,
``column_name``, ``column_no``, ``data_type`` and ``data_length``. Names and types are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.ordering import SortedRows

TABLE = ["owner_name", "table_name"]

# Types that are copied under the basic matching rule.
BASIC_TYPES = ["VARCHAR2", "CHAR", "LONG", "NUMBER", "DATE"]

# Types that are declared with a length.
SIZED_TYPES = ["VARCHAR2", "NVARCHAR2", "CHAR", "NCHAR", "RAW"]

# Output widths, in characters, for types that are not written at their declared length.
DELIMITED_WIDTHS = {
    "DATE": 28,
    "TIMESTAMP(6)": 28,
    "TIMESTAMP(6) WITH LOCAL TIME ZONE": 30,
}
FIXED_WIDTHS = {"NUMBER": 32, "TIMESTAMP(6)": 28}

# Maximum record length accepted by line-oriented database clients.
MAX_LINE_LENGTH = 32_767

_CREATE_TABLE_PREFIX = "CREATE TABLE %s.%s ("


def _width(type_col: str, length_col: str, widths: Mapping[str, int]) -> Column:
    overrides = [
        F.when(F.col(type_col) == name, width) for name, width in widths.items()
    ]
    return F.coalesce(*overrides, length_col)


def compare_columns(
    inventory_df: DataFrame, source_db: str, target_db: str
) -> DataFrame:
    """Compare the columns of two databases to detect schema drift.

    Returns each column's type and length on both sides and its ``drift``: same, changed,
    source_only or target_only.
    """
    source_df, target_df = (
        inventory_df.where(F.col("db_name") == db).select(
            *TABLE,
            "column_name",
            F.col("data_type").alias(f"{side}_type"),
            F.col("data_length").alias(f"{side}_length"),
        )
        for side, db in (("source", source_db), ("target", target_db))
    )
    same_type = F.col("source_type") == F.col("target_type")
    drift = (
        F.when(F.col("target_type").isNull(), "source_only")
        .when(F.col("source_type").isNull(), "target_only")
        .when(same_type & (F.col("source_length") == F.col("target_length")), "same")
        .otherwise("changed")
    )
    return source_df.join(target_df, [*TABLE, "column_name"], "full").withColumn(
        "drift", drift
    )


def plan_copies(inventory_df: DataFrame, source_db: str, target_db: str) -> DataFrame:
    """Count the columns that each matching rule would copy, per source table.

    ``line_length`` is the maximum delimited record length for the strictly matched columns.
    ``verdict`` is ok or the first failed check: no_target, no_shared_column or too_wide.
    """
    in_source = F.col("source_type").isNotNull()
    in_target = F.col("target_type").isNotNull()
    is_strict_match = F.col("drift") == "same"
    is_basic_match = F.col("source_type").isin(BASIC_TYPES) & F.col("target_type").isin(
        BASIC_TYPES
    )
    total_width = F.sum(
        F.when(
            is_strict_match, _width("source_type", "source_length", DELIMITED_WIDTHS)
        )
    )
    line_length = total_width + F.count_if(is_strict_match) - 1
    status = (
        F.when(F.count_if(in_target) == 0, "no_target")
        .when(F.count_if(is_strict_match) == 0, "no_shared_column")
        .when(line_length > MAX_LINE_LENGTH, "too_wide")
        .otherwise("ok")
    )
    return (
        compare_columns(inventory_df, source_db, target_db)
        .groupBy(TABLE)
        .agg(
            F.upper(F.concat_ws(".", *TABLE)).alias("qualified_name"),
            F.count_if(in_source).alias("source_columns"),
            F.count_if(in_source & in_target).alias("name_columns"),
            F.count_if(is_strict_match).alias("strict_columns"),
            F.count_if(is_basic_match).alias("basic_columns"),
            line_length.alias("line_length"),
            status.alias("verdict"),
        )
        .where(F.col("source_columns") > 0)
    )


def build_fixed_width_layout(inventory_df: DataFrame, db: str) -> DataFrame:
    """Compute each column's ``width``, ``start_pos`` and ``end_pos`` in a fixed-width record.

    Columns are ordered by name.
    """
    width = _width("data_type", "data_length", FIXED_WIDTHS).alias("width")
    widths_df = inventory_df.where(F.col("db_name") == db).select(
        *TABLE, "column_name", width
    )
    layout_df = SortedRows(widths_df, ["column_name"], TABLE).with_running_total(
        F.col("width"), "end_pos"
    )
    start_pos = F.col("end_pos") - F.col("width") + 1
    return layout_df.select(*widths_df.columns, start_pos.alias("start_pos"), "end_pos")


def generate_ddl_lines(inventory_df: DataFrame, db: str) -> DataFrame:
    """Generate a CREATE TABLE statement for every table in a database, one row per ``line``.

    Each column produces one line. The first by ``column_no`` also opens the statement and the last
    closes it, which avoids collecting a table's columns into a single row.
    """
    columns_df = inventory_df.where(F.col("db_name") == db)
    sort_key = F.struct("column_no", "column_name")
    bounds_df = columns_df.groupBy(TABLE).agg(
        F.min(sort_key)["column_name"].alias("opening"),
        F.max(sort_key)["column_name"].alias("closing"),
    )
    boundary_name = F.explode(F.array_distinct(F.array("opening", "closing")))
    boundary_columns_df = bounds_df.withColumn("column_name", boundary_name)

    owner, table, name = map(_quote_identifier, [*TABLE, "column_name"])
    length_suffix = F.format_string("(%d)", "data_length")
    line = F.concat_ws(
        "",
        F.when(
            F.col("opening") == F.col("column_name"),
            F.format_string(_CREATE_TABLE_PREFIX, owner, table),
        ),
        F.format_string("  %s %s", name, "data_type"),
        F.when(F.col("data_type").isin(SIZED_TYPES), length_suffix),
        F.when(F.col("closing") == F.col("column_name"), " );").otherwise(","),
    )
    joined_df = columns_df.join(boundary_columns_df, [*TABLE, "column_name"], "left")
    return joined_df.select(*TABLE, "column_no", "column_name", line.alias("line"))


def _quote_identifier(name: str) -> Column:
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))
