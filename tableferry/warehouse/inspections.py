"""Pre- and post-copy data quality checks: counts, rows, keys, schemas and load volumes."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry.frames import create_local_df, union_all
from tableferry.functions.partitions import PARTITION
from tableferry.operators import integrity, inventory
from tableferry.operators.profile import profile_texts
from tableferry.operators.volumes import forecast_daily_rows
from tableferry.warehouse.sandbox import Sandbox
from tableferry.warehouse.tables import (
    BUSINESS_KEY,
    HALF_MONTH_PARTITIONING,
    source_rows,
    source_table,
)

SOURCE_DB, TARGET_DB = "PROD", "TEST"

# Maps each check name to a foreign key column in trades and the table it references.
FOREIGN_KEYS = {
    "unknown_account": ("account_id", "accounts"),
    "unknown_asset": ("asset_key", "assets"),
    "unknown_market": ("market_key", "markets"),
    "unknown_entity": ("entity_key", "entity_xref"),
}


def _get_trades_and_replica(
    spark: SparkSession, data_dir: str
) -> list[ferry.FileTable]:
    return [
        source_table(spark, data_dir, name) for name in ("trades", "trades_replica")
    ]


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts between ``trades`` and its replica, per partition and in total."""
    return ferry.compare_counts(*_get_trades_and_replica(spark, data_dir))


def reconcile_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate distinct trade ID counts to tell duplicate loads from missing rows."""
    comparison_df = ferry.compare_distinct_keys(
        *_get_trades_and_replica(spark, data_dir), "trade_id"
    )
    return comparison_df.withColumnsRenamed(
        {"source_keys": "source_ids", "target_keys": "target_ids"}
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact diff of trades that are missing, duplicated or modified in the replica."""
    return ferry.compare_rows(*_get_trades_and_replica(spark, data_dir))


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per-column mismatches against the replica for trades with a unique business key."""
    return ferry.compare_values(
        *_get_trades_and_replica(spark, data_dir), BUSINESS_KEY, match="name"
    )


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload replica partitions that differ from ``trades`` and return before/after row counts."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.replica(HALF_MONTH_PARTITIONING)
    repairs = [
        astuple(repair)
        for repair in ferry.repair_partitions(sandbox.source("trades"), target)
    ]
    actions_df = create_local_df(
        spark, repairs, f"{PARTITION} STRING, action STRING, rows_before BIGINT"
    )
    counts_after_df = (
        target.read_labelled()
        .groupBy(PARTITION)
        .agg(
            F.count("*").alias("rows_after"), F.count("load_tag").alias("tagged_after")
        )
    )
    return actions_df.join(counts_after_df, PARTITION, "left").fillna(0)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replica rows left by repeated appends and count each row's occurrences."""
    return integrity.count_row_occurrences(
        source_rows(spark, data_dir, "trades_replica")
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades with a duplicate business key, missing details or a foreign key violation."""
    trades_df, details_df = (
        source_rows(spark, data_dir, name) for name in ("trades", "trade_details")
    )
    foreign_keys = {
        check_name: integrity.ForeignKey(
            column, source_rows(spark, data_dir, parent_table)
        )
        for check_name, (column, parent_table) in FOREIGN_KEYS.items()
    }
    return (
        integrity.check_business_key(trades_df, details_df, BUSINESS_KEY)
        .replace(
            {"no_extension": "no_details", "no_fact": "no_trade"}, subset="check_name"
        )
        .unionByName(integrity.check_foreign_keys(trades_df, foreign_keys))
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string values that are too long, empty or padded before their tables are copied."""
    table_names = ("trades", "trade_details", "fail_history", "accounts")
    profiles = {
        name: profile_texts(source_rows(spark, data_dir, name)) for name in table_names
    }
    return union_all(
        profiles[name].select(F.lit(name).alias("table_name"), "*")
        for name in table_names
    )


def expected_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days in December 2024 when a feed's trade volume was far below its baseline."""
    return forecast_daily_rows(
        source_rows(spark, data_dir, "trades"),
        "source_code",
        "business_date",
        learn_from=date(2023, 10, 1),
        check_from=date(2024, 12, 1),
        check_to=date(2024, 12, 31),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column definitions between the production and test databases."""
    catalog_df = source_rows(spark, data_dir, "column_catalog")
    return inventory.compare_columns(catalog_df, SOURCE_DB, TARGET_DB)


def plan_database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each production table's column coverage for a copy to the test database."""
    catalog_df = source_rows(spark, data_dir, "column_catalog")
    return inventory.plan_copies(catalog_df, SOURCE_DB, TARGET_DB)


def record_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed-width column positions for every production table."""
    return inventory.build_fixed_width_layout(
        source_rows(spark, data_dir, "column_catalog"), SOURCE_DB
    )
