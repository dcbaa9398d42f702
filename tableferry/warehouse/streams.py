"""Streaming jobs. Each replays a table as a file stream and restarts between file arrivals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

import tableferry as ferry
from tableferry import storage
from tableferry.functions.keys import hash_bucket, stripe_number
from tableferry.functions.partitions import PARTITION
from tableferry.streaming.jobs import REJECT_COLUMNS
from tableferry.streaming.sinks import LOAD_ID
from tableferry.textfiles.records import FILE_NAME, write_ordered_parts
from tableferry.warehouse import file_loads
from tableferry.warehouse.sandbox import Sandbox, read_with_partition_names

ARRIVALS = 3
LOAD_PARTITIONING = ferry.Partitioning("value", LOAD_ID)

FAIL_STATE_COLUMNS = """
    fail_id BIGINT, report_date DATE, updated_ts TIMESTAMP_NTZ, amount DECIMAL(19,2),
    first_reported DATE, id_stripe INT
"""
LAG_COLUMNS = """
    business_date DATE, source_code STRING, source_rows BIGINT, target_rows BIGINT,
    rows_behind BIGINT, newest_created TIMESTAMP_NTZ
"""


class FileArrivalSimulator:
    """Moves staged ``arrival=n`` subfolders into a stream's input folder, one batch at a time."""

    def __init__(self, sandbox: Sandbox):
        self._spark = sandbox.spark
        self.waiting = sandbox.path("waiting")
        self.inbox = sandbox.path("inbox")
        self.run = ferry.StreamRun(sandbox.path("progress"))
        storage.make_folder(sandbox.spark, self.inbox)

    def stream_of(self, df: DataFrame, *bucket_columns: str) -> DataFrame:
        """Stage ``df`` in out-of-order batches and return a streaming DataFrame that reads them."""
        bucketed_df = df.withColumn("arrival", hash_bucket(bucket_columns, ARRIVALS))
        bucketed_df.write.parquet(self.waiting, partitionBy="arrival")
        reader = self._spark.readStream.schema(df.schema)
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def play(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Deliver each batch, restart the query from its checkpoint and wait for it to finish."""
        for name in storage.list_names(self._spark, self.waiting):
            if name.startswith("arrival="):
                storage.move(
                    self._spark, f"{self.waiting}/{name}", f"{self.inbox}/{name}"
                )
                start_query().awaitTermination()


def stream_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming Volumes trades to the partitioned replica with exactly-once semantics."""
    sandbox = Sandbox(spark, data_dir)
    initial_df = (
        sandbox.source("trades_replica").read().withColumn(LOAD_ID, F.lit("initial"))
    )
    partitioning = ferry.Partitioning("half_month", "business_date", LOAD_ID)
    target = sandbox.table("replica").create_as(initial_df, partitioning)
    simulator = FileArrivalSimulator(sandbox)
    trades = simulator.stream_of(sandbox.source("trades").read(), "trade_id")
    simulator.play(
        lambda: ferry.copy_stream(
            trades, target, simulator.run, where="category = 'Volumes'"
        )
    )
    return read_with_partition_names(target, PARTITION).drop(LOAD_ID)


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load FX deal files as they arrive, and count the loaded and rejected rows per file."""
    sandbox = Sandbox(spark, data_dir)
    columns = f"{file_loads.DEAL_COLUMNS}, {FILE_NAME} STRING, {LOAD_ID} STRING"
    deals = sandbox.table("deals").create(
        file_loads.build_landing_schema(columns), LOAD_PARTITIONING
    )
    rejects = sandbox.table("rejects").create(
        ferry.declare(REJECT_COLUMNS), LOAD_PARTITIONING
    )

    simulator = FileArrivalSimulator(sandbox)
    lines = file_loads.read_landing_records(sandbox, "piped")
    lines = lines.withColumn("arrival", hash_bucket([FILE_NAME], ARRIVALS))
    write_ordered_parts(
        lines,
        simulator.waiting,
        file_loads.DEAL_FORMAT.terminator,
        ["arrival", FILE_NAME],
    )
    simulator.play(
        lambda: ferry.load_arriving_files(
            simulator.inbox,
            file_loads.DEAL_FORMAT,
            deals,
            rejects,
            simulator.run,
            file_column=FILE_NAME,
        )
    )

    combined_df = deals.read().unionByName(rejects.read(), allowMissingColumns=True)
    return combined_df.groupBy(FILE_NAME).agg(
        F.count("deal_id").alias("rows_loaded"),
        F.count("bad_field").alias("rows_rejected"),
        F.sum("buy_amount").cast("decimal(38,2)").alias("amount_sum"),
    )


def stream_upsert_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state and earliest report date for each settlement fail."""
    sandbox = Sandbox(spark, data_dir)
    partitioning = ferry.Partitioning("value", "id_stripe")
    target = sandbox.table("fail_states").create(
        ferry.declare(FAIL_STATE_COLUMNS), partitioning
    )
    simulator = FileArrivalSimulator(sandbox)
    latest_by = ["report_date", "updated_ts", "amount"]
    history = sandbox.source("fail_history").read().select("fail_id", *latest_by)
    reports = simulator.stream_of(history, "report_date")
    reports = reports.withColumn(
        "id_stripe", stripe_number(F.col("fail_id"), 1_000_000, stripes=1024)
    )
    simulator.play(
        lambda: ferry.keep_latest(
            reports,
            target,
            simulator.run,
            key=["fail_id", "id_stripe"],
            latest_by=latest_by,
            earliest={"first_reported": "report_date"},
        )
    )
    return target.read().drop("id_stripe")


def stream_reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the replica's row count lag by business date and source as trades arrive."""
    sandbox = Sandbox(spark, data_dir)
    replica = sandbox.source("trades_replica")
    lag_table = sandbox.table("lag").create(ferry.declare(LAG_COLUMNS))
    simulator = FileArrivalSimulator(sandbox)
    group_keys = ["business_date", "source_code"]
    source_df = (
        sandbox.source("trades").read().select("trade_id", *group_keys, "created_ts")
    )
    trades = simulator.stream_of(source_df, "trade_id")
    simulator.play(
        lambda: ferry.track_lag(
            trades,
            replica,
            lag_table,
            simulator.run,
            by=group_keys,
            created="created_ts",
        )
    )
    return lag_table.read()
