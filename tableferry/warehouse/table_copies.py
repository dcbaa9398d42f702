"""Jobs that copy full or filtered tables into the test database."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry.errors import TargetNotEmptyError
from tableferry.frames import union_all
from tableferry.functions.schemas import extend_schema, select_fields
from tableferry.operators.rejects import REJECT_REASON_COLUMN
from tableferry.warehouse.sandbox import Sandbox
from tableferry.warehouse.tables import BUSINESS_KEY, HALF_MONTH_PARTITIONING

TRADE_REFERENCES = [
    ferry.Reference("trades", BUSINESS_KEY, "trade_details"),
    ferry.Reference("trades", ["account_id"], "accounts"),
    ferry.Reference("trades", ["asset_key"], "assets"),
    ferry.Reference("trades", ["market_key"], "markets"),
    ferry.Reference("trades", ["entity_key"], "entity_xref"),
    ferry.Reference("entity_xref", ["entity_id"], "entities"),
    ferry.Reference(
        "trades",
        ["segment_key"],
        "segments",
        ["trim(child)"],
        parent="nullif(trim(parent), '')",
        within=["version_no"],
    ),
]

REFRESHED_TABLES = [
    "trades",
    "trade_details",
    "fail_history",
    "accounts",
    "assets",
    "markets",
    "entity_xref",
    "entities",
]

STRICT_FAIL_COLUMNS = """
    fail_id BIGINT, report_date DATE, source_code STRING, account_id BIGINT NOT NULL,
    ledger_account STRING, amount DECIMAL(9,2), updated_ts TIMESTAMP_NTZ, remark VARCHAR(300)
"""


def copy_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all trades to the replica, skipping columns affected by schema drift."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.replica()
    ferry.copy_table(sandbox.source("trades"), target)
    return target.read()


def copy_basic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trades' string, numeric and date columns to the replica, cast to its types."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.replica()
    ferry.copy_table(sandbox.source("trades"), target, match="basic")
    return target.read()


def copy_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the replica with the trades in the Volumes category."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.replica()
    ferry.copy_table(
        sandbox.source("trades"), target, where="category = 'Volumes'", mode="replace"
    )
    return target.read()


def copy_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an initial load into empty and populated targets and return before/after metrics."""
    sandbox = Sandbox(spark, data_dir)
    trades = sandbox.source("trades")
    replica = sandbox.replica()
    targets = {
        "fresh": sandbox.table("fresh").create(replica.schema),
        "filled": replica,
    }
    metric_dfs = []
    for name, target in targets.items():
        rows_before, outcome = target.count(), "loaded"
        try:
            ferry.copy_table(trades, target, mode="if_empty")
        except TargetNotEmptyError:
            outcome = "refused"
        metric_dfs.append(
            target.read().agg(
                F.lit(name).alias("target_name"),
                F.lit(outcome).alias("outcome"),
                F.lit(rows_before).cast("long").alias("rows_before"),
                F.count("*").alias("rows_after"),
                F.sum("amount").cast("decimal(38,2)").alias("amount_sum"),
            )
        )
    return union_all(metric_dfs)


def copy_recent_rows(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 1, 1),
    lookback_days: int = 2,
) -> DataFrame:
    """Run a daily incremental load: replace recent rows, rewriting only affected partitions."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.replica(HALF_MONTH_PARTITIONING)
    is_recent = ferry.created_since("created_ts", as_of, lookback_days)
    ferry.copy_table(
        sandbox.source("trades"), target, where=is_recent, mode="replace_where"
    )
    return target.read()


def copy_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``trade_details`` from this run's prod schema to ``details_copy`` in its qa schema."""
    sandbox = Sandbox(spark, data_dir)
    prod_schema = sandbox.new_schema("prod")
    qa_schema = sandbox.new_schema("qa")
    details = sandbox.source("trade_details")
    source = ferry.CatalogTable(spark, f"{prod_schema}.trade_details").create_as(
        details.read()
    )
    target = ferry.CatalogTable(spark, f"{qa_schema}.details_copy").create_like(source)
    ferry.copy_by_name(
        spark, [source.name], to_schema=qa_schema, to_table="details_copy"
    )
    return target.read()


def copy_many(spark: SparkSession, data_dir: str, workers: int = 8) -> DataFrame:
    """Run a full refresh of eight tables twice and return per-table metrics for the second run."""
    sandbox = Sandbox(spark, data_dir)
    sources = [sandbox.source(name) for name in REFRESHED_TABLES]
    pairs = [
        (source, sandbox.table(source.name).create(source.schema)) for source in sources
    ]
    ferry.copy_tables(pairs, mode="replace", workers=workers)
    reports = ferry.copy_tables(pairs, mode="replace", workers=workers)
    return union_all(
        target.read().agg(
            F.lit(source.name).alias("table_name"),
            F.lit(report.rows_written).cast("long").alias("rows_written"),
            F.count("*").alias("rows_after"),
            F.count_distinct(target.schema.names[0]).alias("keys_after"),
        )
        for (source, target), report in zip(pairs, reports)
    )


def copy_sharded(spark: SparkSession, data_dir: str, num_shards: int = 20) -> DataFrame:
    """Copy all trades, sharded into ``trade_id`` ranges with roughly equal row counts."""
    sandbox = Sandbox(spark, data_dir)
    trades = sandbox.source("trades")
    target = sandbox.table("trades").create(trades.schema)
    ferry.copy_sharded(trades, target, "trade_id", num_shards)
    return target.read()


def copy_capped(spark: SparkSession, data_dir: str, max_rows: int = 1000) -> DataFrame:
    """Copy up to ``max_rows`` arbitrary USD trades as a trial load."""
    sandbox = Sandbox(spark, data_dir)
    trades = sandbox.source("trades")
    target = sandbox.table("trial").create(
        select_fields(trades.schema, *BUSINESS_KEY, "currency", "amount")
    )
    ferry.copy_table(trades, target, where="currency = 'USD'", cap=max_rows)
    return target.read()


def copy_hash_buckets(
    spark: SparkSession, data_dir: str, num_buckets: int = 3
) -> DataFrame:
    """Copy the accounts one hash bucket at a time, bucketed by customer code and account name."""
    sandbox = Sandbox(spark, data_dir)
    accounts = sandbox.source("accounts")
    key_columns = ["customer_code", "account_name"]
    schema = extend_schema(
        select_fields(accounts.schema, "account_id", *key_columns), "bucket_no INT"
    )
    target = sandbox.table("accounts").create(schema)
    for bucket in range(num_buckets):
        ferry.copy_bucket(accounts, target, key_columns, bucket, num_buckets)
    return target.read()


def copy_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``fail_history`` into a stricter table; return loaded rows and rejects with reasons."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("strict_fails").create(ferry.declare(STRICT_FAIL_COLUMNS))
    rejects = ferry.Rejects(
        sandbox.path("rejects"), limit=None, labels={"account_id": "account"}
    )
    ferry.copy_table(
        sandbox.source("fail_history"), target, match="name", rejects=rejects
    )
    combined_df = spark.read.parquet(rejects.folder).unionByName(
        target.read(), allowMissingColumns=True
    )
    reason = F.col(REJECT_REASON_COLUMN).alias("reason")
    return combined_df.select(
        "fail_id", "report_date", "account_id", "amount", "remark", reason
    )


def upsert_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each trade into the replica by business key."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.replica(HALF_MONTH_PARTITIONING)
    order_columns = ["created_ts", "amount", "account_id", "category", "currency"]
    ferry.upsert(
        sandbox.source("trades"), target, BUSINESS_KEY, latest_by=order_columns
    )
    return target.read()


def copy_related_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a quarter's trades and all referenced rows to a test schema, and count rows per key."""
    sandbox = Sandbox(spark, data_dir)
    sources = map(
        sandbox.source,
        ["trades", *(reference.to_table for reference in TRADE_REFERENCES)],
    )
    tables = {
        src.name: (src, sandbox.table(src.name).create(src.schema)) for src in sources
    }
    in_quarter = F.col("business_date").between(date(2024, 10, 1), date(2024, 12, 31))
    ferry.copy_related(
        tables, "trades", in_quarter, TRADE_REFERENCES, workers=len(tables)
    )
    keys_df = union_all(
        target.read().select(
            F.lit(name).alias("table_name"),
            F.col(target.schema.names[0]).cast("string").alias("key_text"),
        )
        for name, (_, target) in tables.items()
    )
    return keys_df.groupBy(keys_df.columns).agg(F.count("*").alias("row_count"))
