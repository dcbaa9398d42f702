"""Jobs that export warehouse tables to text files and copy tables through those exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

import tableferry as ferry
from tableferry.frames import create_local_df, union_all
from tableferry.functions import datetimes
from tableferry.functions.schemas import type_class
from tableferry.operators import inventory
from tableferry.operators.profile import count_terminator_collisions
from tableferry.textfiles.records import RECORD
from tableferry.warehouse.sandbox import Sandbox
from tableferry.warehouse.tables import REPORT_DAY_PARTITIONING, source_rows

# Uses a separator that is unlikely to appear in free-text columns.
RARE_SEPARATOR_FORMAT = ferry.Delimited(separator="`^|")

# Field and record terminators commonly used in exports.
COMMON_TERMINATORS = ["|", "||", "^", "#|", "`^|", "~\n"]

FREE_TEXT_COLUMNS = {
    "trades": "note",
    "fail_history": "remark",
    "accounts": "account_name",
}
FIXED_WIDTH_ACCOUNT_COLUMNS = [
    "account_id",
    "mnemonic",
    "account_name",
    "credit_limit",
    "created_ts",
]

ORBIT_SECOND_HALF = """
    SELECT amount, trade_id, business_date, currency, note
    FROM IDENTIFIER(:trades)
    WHERE source_code = 'ORBIT' AND business_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
"""

MANIFEST_COLUMNS = """
    table_name STRING, column_no INT, column_name STRING, type_class STRING,
    field_separator STRING, record_count BIGINT, set_aside_count BIGINT
"""


def _read_header_and_records(export: ferry.Export) -> DataFrame:
    records_df = export.records().select(F.lit("record").alias("kind"), RECORD)
    return create_local_df(
        export.spark, [("header", export.header())], records_df.schema
    ).union(records_df)


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``fail_history`` as delimited records."""
    sandbox = Sandbox(spark, data_dir)
    return ferry.export_table(
        sandbox.source("fail_history"), sandbox.path("out"), RARE_SEPARATOR_FORMAT
    ).records()


def export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ORBIT feed's H2 2024 trades with a header, in the query's column order."""
    sandbox = Sandbox(spark, data_dir)
    parameters = sandbox.views("trades")
    export = ferry.export_query(
        spark, ORBIT_SECOND_HALF, sandbox.path("out"), parameters=parameters
    )
    return _read_header_and_records(export)


def export_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trades as gzip-compressed records."""
    sandbox = Sandbox(spark, data_dir)
    trades, record_format = sandbox.source("trades"), ferry.Delimited(separator="#|")
    return ferry.export_table(
        trades, sandbox.path("out"), record_format, compression="gzip"
    ).records()


def export_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fails reported on the 10th, 20th and 30th of each month, one output per partition."""
    sandbox = Sandbox(spark, data_dir)
    export = ferry.export_table(
        sandbox.source("fail_history"),
        sandbox.path("out"),
        RARE_SEPARATOR_FORMAT,
        names=["fail_id", "source_code", "amount", "remark"],
        partition="P20[0-9]{5}0",
    )
    return export.records()


def export_capped(
    spark: SparkSession, data_dir: str, max_rows_per_partition: int = 50
) -> DataFrame:
    """Export the top N fails by amount for each report date, one output per partition."""
    sandbox = Sandbox(spark, data_dir)
    amounts_df = (
        sandbox.source("fail_history").read().select("report_date", "fail_id", "amount")
    )
    export = ferry.export_table(
        ferry.View(amounts_df, "largest_fails", REPORT_DAY_PARTITIONING),
        sandbox.path("out"),
        names=["fail_id", "amount"],
        partition="P[0-9]{8}",
        order_by=[F.desc_nulls_last("amount"), "fail_id"],
        cap=max_rows_per_partition,
    )
    return export.read_outputs()


def export_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fails from two overlapping date ranges to one export with a single header."""
    sandbox = Sandbox(spark, data_dir)
    fails = sandbox.source("fail_history")
    output_dir = sandbox.path("out")
    for date_filter in (
        "report_date < DATE '2024-12-16'",
        "report_date >= DATE '2024-12-09'",
    ):
        ferry.export_table(
            fails,
            output_dir,
            names=["fail_id", "report_date", "amount"],
            where=date_filter,
            append=True,
        )
    return _read_header_and_records(ferry.Export(spark, output_dir))


def export_with_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export three tables in parallel and return their manifest metadata, one row per column."""
    sandbox = Sandbox(spark, data_dir)
    sources = [
        sandbox.source(name) for name in ("accounts", "trade_details", "fail_history")
    ]
    manifest_rows = []
    for export in ferry.export_tables(
        sources, sandbox.path("out"), RARE_SEPARATOR_FORMAT, workers=3
    ):
        manifest = export.manifest
        metadata = (
            manifest.record_format.separator,
            manifest.record_count,
            manifest.set_aside_count,
        )
        for ordinal, field in enumerate(manifest.schema, start=1):
            manifest_rows.append(
                (manifest.table, ordinal, field.name, type_class(field), *metadata)
            )
    return create_local_df(spark, manifest_rows, MANIFEST_COLUMNS)


def export_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accounts as fixed-width records, rejecting rows whose names do not fit the layout."""
    return _export_fixed_width_accounts(Sandbox(spark, data_dir)).records()


def copy_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy accounts into a table through a fixed-width export."""
    sandbox = Sandbox(spark, data_dir)
    export = _export_fixed_width_accounts(sandbox)
    target = sandbox.table("account_cards").create(export.schema)
    ferry.copy_table(export, target)
    return target.read()


def _export_fixed_width_accounts(sandbox: Sandbox) -> ferry.Export:
    accounts = sandbox.source("accounts")
    record_format = ferry.FixedWidth()
    return ferry.export_table(
        accounts,
        sandbox.path("cards"),
        record_format,
        names=FIXED_WIDTH_ACCOUNT_COLUMNS,
        header=False,
    )


def export_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export fails sorted by report date as comma-separated lines prefixed with a row number."""
    sandbox = Sandbox(spark, data_dir)
    fails_df = (
        sandbox.source("fail_history").read().select("fail_id", "report_date", "amount")
    )
    sort_keys = ["report_date", "fail_id", F.asc_nulls_last("amount")]
    record_format = ferry.Delimited(
        separator=",", terminator="\n", date_masks=[datetimes.SLASH_DATE]
    )
    records_df = ferry.export_numbered(
        fails_df, sort_keys, sandbox.path("out"), record_format
    ).records()
    return records_df.select(
        F.substring_index(RECORD, ",", 1).cast("long").alias("row_no"), RECORD
    )


def export_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trades, globally sorted across files by account and descending business date."""
    sandbox = Sandbox(spark, data_dir)
    export = ferry.export_table(
        sandbox.source("trades"),
        sandbox.path("out"),
        names=["account_id", "business_date", "trade_id"],
        order_by=[F.asc_nulls_last("account_id"), F.desc("business_date"), "trade_id"],
    )
    return export.numbered_rows("record_no")


def export_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip ``fail_history`` through quoted CSV, which supports arbitrary remark text."""
    sandbox = Sandbox(spark, data_dir)
    return ferry.export_table(
        sandbox.source("fail_history"), sandbox.path("out"), ferry.Quoted()
    ).read()


def export_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a DDL script for all production tables and return its numbered lines."""
    sandbox = Sandbox(spark, data_dir)
    ddl_df = inventory.generate_ddl_lines(
        sandbox.source("column_catalog").read(), "PROD"
    )
    sort_keys = [*inventory.TABLE, "column_no", "column_name"]
    return ferry.export_lines(ddl_df, "line", sort_keys, sandbox.path("out"))


def load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all trades, then overwrite the replica from the export using only manifest metadata."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.replica()
    export_dir = sandbox.path("out")
    ferry.export_table(sandbox.source("trades"), export_dir, RARE_SEPARATOR_FORMAT)
    ferry.load_exports([export_dir], [target], mode="replace")
    return target.read()


def terminator_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free-text values containing each common terminator, to help choose a safe one."""
    return union_all(
        count_terminator_collisions(
            source_rows(spark, data_dir, table), column, COMMON_TERMINATORS
        ).select(F.lit(f"{table}.{column}").alias("text_column"), "*")
        for table, column in FREE_TEXT_COLUMNS.items()
    )


def format_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format account dates and timestamps with each export mask and round-trip two-digit years."""
    opened_on = F.col("opened_on")
    created_ts = F.col("created_ts")
    formatted_df = source_rows(spark, data_dir, "accounts").select(
        "account_id",
        datetimes.format_date(opened_on, datetimes.SHORT_DATE).alias("short_date"),
        datetimes.format_date(opened_on, datetimes.LONG_DATE).alias("long_date"),
        datetimes.format_date(opened_on, datetimes.SLASH_DATE).alias("slash_date"),
        datetimes.format_date(opened_on, datetimes.COMPACT_DATE).alias("compact_date"),
        datetimes.format_timestamp(created_ts, datetimes.SHORT_TIMESTAMP).alias(
            "short_ts"
        ),
        datetimes.format_timestamp(created_ts, datetimes.LONG_TIMESTAMP).alias(
            "long_ts"
        ),
        datetimes.format_timestamp(created_ts, datetimes.SLASH_TIMESTAMP).alias(
            "slash_ts"
        ),
        datetimes.format_timestamp(created_ts, datetimes.SLASH_TIMESTAMP_12H).alias(
            "clock_ts"
        ),
    )
    parsed_date = datetimes.parse_datetime(
        F.col("short_date"), [datetimes.SHORT_DATE], DateType()
    )
    return formatted_df.withColumn("reread_date", parsed_date)
