"""Routine operations: an audited multi-step copy job and standard post-load check queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry.operators.ordering import top_n_rows
from tableferry.plans.job import AUDIT_COLUMNS
from tableferry.warehouse.sandbox import Sandbox
from tableferry.warehouse.tables import source_rows

LOOKUP_TRADE_ID = 101652
LOOKUP_ROWS = 100
PAGE_SIZE = 500
IDS_PER_SLOT = 72

STANDARD_STATEMENTS = {
    "count_all": "SELECT count(*) AS count_star FROM IDENTIFIER(:trades)",
    "count_gbp": "SELECT count(*) AS count_star FROM IDENTIFIER(:trades) WHERE currency = 'GBP'",
    "lookup": f"SELECT * FROM IDENTIFIER(:trades) WHERE trade_id = :trade LIMIT {LOOKUP_ROWS}",
    "page": f"SELECT * FROM IDENTIFIER(:trades) WHERE trade_id > :trade LIMIT {PAGE_SIZE}",
    "top": f"""
        SELECT * FROM IDENTIFIER(:trades) WHERE currency = 'GBP'
        ORDER BY amount NULLS LAST LIMIT {PAGE_SIZE}
    """,
}

CURRENCY_AND_YEAR_FILTER = """
    currency = :currency
    AND business_date BETWEEN make_date(:year, 1, 1) AND make_date(:year, 12, 31)
"""


def run_job(spark: SparkSession, data_dir: str, workers: int = 4) -> DataFrame:
    """Run a job of four copy steps, one with a missing source, and return its audit records.

    The run-level year overrides the job and step values; a step's currency overrides the job's.
    """
    sandbox = Sandbox(spark, data_dir)
    trades = sandbox.source("trades")
    fails = sandbox.source("fail_history")

    def build_copy_step(name: str, table: ferry.FileTable, **options) -> dict:
        target = sandbox.table(name).create(table.schema)
        locations = {"source": {"path": table.path}, "target": target.name}
        return {
            "name": name,
            "action": "copy_table",
            "match": "name",
            **locations,
            **options,
        }

    gbp_params = {"currency": "GBP", "year": 2022}
    job_config = {
        "name": "refresh_by_currency",
        "workers": workers,
        "parameters": {"currency": "USD", "year": 2023},
        "steps": [
            build_copy_step("dollars", trades, where=CURRENCY_AND_YEAR_FILTER),
            build_copy_step(
                "pounds", trades, where=CURRENCY_AND_YEAR_FILTER, parameters=gbp_params
            ),
            build_copy_step(
                "missing", trades, source=sandbox.table("retired_trades").name
            ),
            build_copy_step("fails", fails),
        ],
    }
    audit = sandbox.table("audit").create(ferry.declare(AUDIT_COLUMNS))
    try:
        run = ferry.run_job(
            ferry.job_from_description(spark, job_config), audit, {"year": 2024}
        )
    except ferry.JobFailed as exc:
        run = exc.run
    records = audit.read().where(F.col("run_id") == run.run_id)
    return records.select(
        "step_name", "status", "num_rows", F.lit(run.status).alias("job_status")
    )


def timed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time the five standard queries on the trades table and return this run's audit records."""
    sandbox = Sandbox(spark, data_dir)
    steps = [
        ferry.timed_query(spark, name, sql) for name, sql in STANDARD_STATEMENTS.items()
    ]
    job = ferry.Job(
        "standard_statements",
        steps,
        {"trade": LOOKUP_TRADE_ID, **sandbox.views("trades")},
    )
    timings = sandbox.table("timings").create(ferry.declare(AUDIT_COLUMNS))
    run = ferry.run_job(job, timings)
    records = timings.read().where(F.col("run_id") == run.run_id)
    return records.select(
        "step_name", "status", F.col("num_rows").cast("int"), "count_star"
    )


def top_k(spark: SparkSession, data_dir: str, currency: str = "GBP") -> DataFrame:
    """Return the 500 trades with the lowest amounts in the given currency."""
    trades = source_rows(spark, data_dir, "trades").where(F.col("currency") == currency)
    sort_keys = [F.asc_nulls_last("amount"), "trade_id", "business_date"]
    return top_n_rows(
        trades.select("trade_id", "business_date", "amount"), sort_keys, PAGE_SIZE
    )


def page_rows(spark: SparkSession, data_dir: str, offset: int = 1400) -> DataFrame:
    """Return the page of 500 trades after slot ``offset``, where each slot spans 72 trade IDs."""
    # Filter directly on trade_id so predicate pushdown can use file statistics.
    after_offset = F.col("trade_id") >= (offset + 1) * IDS_PER_SLOT
    slot = F.expr(f"trade_id DIV {IDS_PER_SLOT}").alias("slot")
    trades = source_rows(spark, data_dir, "trades").where(after_offset)
    sort_keys = ["trade_id", "business_date", F.asc_nulls_last("amount")]
    return top_n_rows(
        trades.select(slot, "trade_id", "business_date", "amount"), sort_keys, PAGE_SIZE
    )


def point_lookup(
    spark: SparkSession, data_dir: str, trade_id: int = LOOKUP_TRADE_ID
) -> DataFrame:
    """Return up to 100 rows for one trade, including amendments, oldest first."""
    sort_keys = ["business_date", "created_ts", "amount"]
    trade_df = source_rows(spark, data_dir, "trades").where(
        F.col("trade_id") == trade_id
    )
    sorted_df = trade_df.select("trade_id", *sort_keys).orderBy(
        *map(F.asc_nulls_last, sort_keys)
    )
    return sorted_df.limit(LOOKUP_ROWS)
