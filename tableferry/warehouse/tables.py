"""Warehouse table metadata not stored in the data files: keys, partitioning and column lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry import FileTable, Partitioning

HALF_MONTH_PARTITIONING = Partitioning("half_month", "business_date")
HALF_MONTH_FEED_PARTITIONING = Partitioning(
    "half_month", "business_date", "source_code"
)
REPORT_DAY_PARTITIONING = Partitioning("day", "report_date")
REPORT_DAY_FEED_PARTITIONING = Partitioning("day", "report_date", "source_code")

BUSINESS_KEY = ["trade_id", "business_date", "source_code"]

PARTITIONINGS = {
    "trades": HALF_MONTH_FEED_PARTITIONING,
    "trade_details": HALF_MONTH_FEED_PARTITIONING,
    "trades_replica": HALF_MONTH_FEED_PARTITIONING,
    "fail_history": REPORT_DAY_FEED_PARTITIONING,
}

# Declared lengths of string columns. Stored values may exceed them.
DECLARED_LENGTHS = {
    "trades": {
        "source_code": 12,
        "category": 20,
        "event_type": 20,
        "asset_key": 180,
        "market_key": 20,
        "entity_key": 20,
        "segment_key": 30,
        "currency": 3,
        "note": 4000,
    },
    "trade_details": {
        "source_code": 12,
        "trade_type": 10,
        "owner_code": 30,
        "trade_status": 10,
    },
    "trades_replica": {
        "source_code": 12,
        "category": 20,
        "event_type": 40,
        "currency": 3,
        "item_count": 20,
        "load_tag": 16,
    },
    "fail_history": {"source_code": 12, "ledger_account": 8, "remark": 4000},
    "accounts": {"customer_code": 10, "mnemonic": 10, "account_name": 60},
    "assets": {"asset_key": 180, "level_0": 120, "level_1": 120, "level_2": 120},
    "markets": {"market_key": 20, "country": 60, "agent": 60},
    "entity_xref": {"entity_key": 20},
    "entities": {"entity_name": 60},
    "segments": {"child": 30, "parent": 30, "segment_name": 60},
}


def source_table(spark: SparkSession, data_dir: str, name: str) -> FileTable:
    """Return a warehouse table with its declared column lengths and partitioning."""
    return FileTable(
        spark,
        f"{data_dir}/{name}.parquet",
        lengths=DECLARED_LENGTHS.get(name),
        partitioning=PARTITIONINGS.get(name),
    )


def source_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return all rows of a warehouse table."""
    return source_table(spark, data_dir, name).read()
