"""Jobs that ingest text files from upstream systems: securities, currency deals and teams."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tableferry as ferry
from tableferry.frames import union_all
from tableferry.functions import datetimes
from tableferry.functions.schemas import select_fields
from tableferry.textfiles.load import read_rejected_records
from tableferry.textfiles.records import FILE_NAME, write_ordered_parts
from tableferry.warehouse.sandbox import Sandbox

# Space-only values load as null in columns whose declared length exceeds this threshold.
BLANK_IS_NULL_ABOVE = 265

SECURITY_FORMAT = ferry.Delimited(
    separator="#|",
    terminator="~\n",
    header_prefix="SECURITY_ID#|",
    blank_is_null_above=BLANK_IS_NULL_ABOVE,
    date_masks=(datetimes.SHORT_DATE, "DD-MON-YYYY"),
)
DEAL_FORMAT = ferry.Delimited(
    separator="|",
    terminator="\n",
    exact_fields=True,
    date_masks=(datetimes.SLASH_DATE,),
    timestamp_masks=(datetimes.SLASH_TIMESTAMP,),
)
TEAM_FORMAT = ferry.FixedWidth(
    positions={"created_ts": (1, 28), "reports": (29, 40), "team_name": (41, 219)},
    trim_text=True,
    timestamp_masks=(datetimes.SHORT_TIMESTAMP,),
)
LAYOUTS = {"delimited": SECURITY_FORMAT, "piped": DEAL_FORMAT, "fixed": TEAM_FORMAT}

# Staging loads read every field as a string and treat each file's first line as a header.
STAGING_FIELDS = [f"field_{ordinal}" for ordinal in range(1, 7)]
STAGING_POSITIONS = dict(zip(STAGING_FIELDS, TEAM_FORMAT.positions.values()))
STAGING_LAYOUTS = {
    "piped": (replace(DEAL_FORMAT, leading_header=True), STAGING_FIELDS),
    "fixed": (
        replace(TEAM_FORMAT, positions=STAGING_POSITIONS, leading_header=True),
        list(STAGING_POSITIONS),
    ),
}

SECURITY_COLUMNS = """
    file_name STRING, security_id BIGINT NOT NULL, description VARCHAR(300), maturity_date DATE,
    face_amount DECIMAL(19,2)
"""
DEAL_COLUMNS = """
    deal_id BIGINT NOT NULL, trade_date DATE, buy_currency STRING, sell_currency STRING,
    buy_amount DECIMAL(19,2), booked_ts TIMESTAMP_NTZ
"""
TEAM_COLUMNS = "created_ts TIMESTAMP_NTZ, reports INT, team_name STRING"

# IDs and headcounts arrive as digit-only strings.
NUMERIC_PATTERNS = {
    "security_id": "[0-9]{1,18}",
    "deal_id": "[0-9]{1,18}",
    "reports": "[0-9]{1,9}",
}


def build_landing_schema(schema_ddl: str) -> StructType:
    """Build a landing file schema from DDL, with validation patterns for its integer columns."""
    return ferry.declare(schema_ddl, NUMERIC_PATTERNS)


def read_landing_records(sandbox: Sandbox, layout: str) -> DataFrame:
    """Return the raw records of all landing files with the given layout."""
    return (
        sandbox.source("landing_records").read().where(F.col("file_layout") == layout)
    )


def _write_landing_files(sandbox: Sandbox, layout: str) -> str:
    """Write landing records as ordered text, with one directory of part files per source file."""
    landing_dir = sandbox.path(f"landing_{layout}")
    records_df = read_landing_records(sandbox, layout)
    write_ordered_parts(
        records_df,
        landing_dir,
        LAYOUTS[layout].terminator,
        [FILE_NAME],
        F.col("record_id"),
    )
    return landing_dir


def _load_securities(sandbox: Sandbox) -> tuple[ferry.CatalogTable, ferry.Rejects]:
    target = sandbox.table("securities").create(build_landing_schema(SECURITY_COLUMNS))
    rejects = ferry.Rejects(sandbox.path("rejects"), limit=None)
    landing_dir = _write_landing_files(sandbox, "delimited")
    ferry.load_files(
        landing_dir, SECURITY_FORMAT, target, file_column=FILE_NAME, rejects=rejects
    )
    return target, rejects


def load_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the securities files and return the valid records with their source file names."""
    target, _ = _load_securities(Sandbox(spark, data_dir))
    return target.read()


def load_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the securities files and return each rejected record with its first invalid field."""
    _, rejects = _load_securities(Sandbox(spark, data_dir))
    return read_rejected_records(spark, rejects.folder, SECURITY_FORMAT)


def reload_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the securities files, then reprocess the rejected records with an ISO date mask."""
    sandbox = Sandbox(spark, data_dir)
    target, rejects = _load_securities(sandbox)
    retry_format = replace(
        SECURITY_FORMAT, header_prefix=None, date_masks=[datetimes.ISO_DATE]
    )
    remaining_rejects = ferry.Rejects(sandbox.path("remaining_rejects"), limit=None)
    ferry.load_files(
        rejects.folder,
        retry_format,
        target,
        file_column=FILE_NAME,
        rejects=remaining_rejects,
    )
    return target.read()


def load_error_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load securities files, skipping any with over ten rejects, and return a per-file report."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("securities").create(build_landing_schema(SECURITY_COLUMNS))
    landing_dir = _write_landing_files(sandbox, "delimited")
    rejects = ferry.Rejects(sandbox.path("rejects"))
    report_df = ferry.load_each_file(
        landing_dir, SECURITY_FORMAT, target, rejects, file_column=FILE_NAME
    )
    loaded_counts_df = (
        target.read().groupBy(FILE_NAME).agg(F.count("*").alias("rows_loaded"))
    )
    report_df = report_df.drop("blank_records", "skipped_lines")
    return report_df.join(loaded_counts_df, FILE_NAME, "left").fillna(
        {"rows_loaded": 0}
    )


def load_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fixed-width team files, writing invalid and blank lines to separate side outputs."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("teams").create(build_landing_schema(TEAM_COLUMNS))
    landing_dir = _write_landing_files(sandbox, "fixed")
    rejects = ferry.Rejects(sandbox.path("rejects"), limit=None)
    ferry.load_files(
        landing_dir,
        TEAM_FORMAT,
        target,
        rejects=rejects,
        discards=sandbox.path("discards"),
    )
    return target.read()


def load_external_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the currency deals table from pipe-delimited files twice to show idempotency."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("deals").create(build_landing_schema(DEAL_COLUMNS))
    landing_dir = _write_landing_files(sandbox, "piped")
    for run in ("first", "second"):
        rejects = ferry.Rejects(sandbox.path(f"{run}_rejects"), limit=None)
        ferry.load_files(
            landing_dir,
            DEAL_FORMAT,
            target,
            rejects=rejects,
            mode="replace",
            count_target=True,
        )
    return target.read()


def load_skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the deal and team files as strings, always skipping the first line of each file.

    Each staging table has a matching report table that accounts for every input line.
    """
    sandbox = Sandbox(spark, data_dir)
    staging_schema = ferry.declare(
        ", ".join(f"{name} STRING" for name in [FILE_NAME, *STAGING_FIELDS])
    )

    def stage_files(layout: str) -> DataFrame:
        record_format, fields = STAGING_LAYOUTS[layout]
        target = sandbox.table(layout).create(staging_schema)
        report_df = ferry.load_each_file(
            _write_landing_files(sandbox, layout),
            record_format,
            target,
            ferry.Rejects(sandbox.path(f"rejects_{layout}"), limit=None),
            schema=select_fields(staging_schema, *fields),
            file_column=FILE_NAME,
            discards=sandbox.path(f"discards_{layout}"),
        )
        sandbox.table(f"{layout}_report").create_as(report_df)
        return target.read().select(
            FILE_NAME, F.lit(layout).alias("file_layout"), *STAGING_FIELDS
        )

    return union_all(map(stage_files, STAGING_LAYOUTS))
