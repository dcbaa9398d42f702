"""SQL-driven jobs: query copies, scripts, and in-place updates and deletes."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry.functions.partitions import SUBPARTITION
from tableferry.operators.selection import find_partitions
from tableferry.textfiles.export import ROW_NUMBER
from tableferry.warehouse.sandbox import Sandbox

SUMMER_FX_TRADES = """
    SELECT * FROM IDENTIFIER(:trades)
    WHERE business_date BETWEEN DATE '2024-06-01' AND DATE '2024-09-30'
      AND source_code LIKE 'FXQ%I';
"""

LEDGER_AMOUNTS = (
    "SELECT ledger_account AS account_number, fail_id, amount FROM IDENTIFIER(:fails)"
)

EARLY_OCTOBER_OF_FEED = """
    SELECT :run_no AS run_no, trade_id, business_date, source_code, amount
    FROM IDENTIFIER(:table)
    WHERE business_date BETWEEN make_date(:year, 10, 1) AND make_date(:year, 10, 15)
      AND source_code = :source
"""

SEPTEMBER_ROWS = """
    SELECT * FROM IDENTIFIER(:table)
    WHERE business_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
"""

LATEST_VERSION = """
    SELECT * FROM IDENTIFIER(:table)
    WHERE version_no = (SELECT max(version_no) FROM IDENTIFIER(:table))
"""

# No join hints: Spark broadcasts a dimension only if it is below the size threshold, and
# otherwise splits a skewed account's partition across several tasks.
SETTLEMENT_VOLUMES = """
    SELECT t.business_date, t.source_code, t.event_type, t.currency,
           d.trade_type, d.owner_code, d.trade_status, s.level_0, s.level_1, s.level_2,
           m.country, m.agent, a.mnemonic, e.entity_id, e.entity_name,
           sum(t.item_count) AS item_sum, sum(t.amount) AS amount_sum, sum(t.usd_amount) AS usd_sum
    FROM IDENTIFIER(:trades) t
    JOIN IDENTIFIER(:assets) s ON s.asset_key = t.asset_key
    JOIN IDENTIFIER(:trade_details) d
      ON d.trade_id = t.trade_id AND d.business_date = t.business_date
     AND d.source_code = t.source_code
    LEFT JOIN IDENTIFIER(:accounts) a
      ON a.account_id = t.account_id AND a.mnemonic NOT IN ('CCPNORTH', 'CCPSOUTH')
    LEFT JOIN IDENTIFIER(:markets) m
      ON m.market_key = t.market_key AND m.country <> 'Dummy'
     AND m.agent NOT IN ('CONTROL', 'DUMMY AGENT')
    LEFT JOIN IDENTIFIER(:entity_xref) x ON x.entity_key = t.entity_key
    LEFT JOIN IDENTIFIER(:entities) e ON e.entity_id = x.entity_id
    WHERE t.business_date BETWEEN make_date(:year, 1, 1) AND make_date(:year, 12, 31)
      AND t.source_code IN ('ORBIT', 'KESTREL')
      AND t.category = 'Volumes' AND t.event_type <> 'Hand Ticket'
      AND d.trade_type IN ('BUY', 'SELL', 'PURCHASE', 'SALE') AND d.owner_code <> 'Prime Brokerage'
      AND s.level_0 IN ('Equity', 'Fixed Income')
    GROUP BY ALL
"""

SETTLEMENT_COLUMNS = """
    business_date DATE, source_code STRING, event_type STRING, currency STRING, trade_type STRING,
    owner_code STRING, trade_status STRING, level_0 STRING, level_1 STRING, level_2 STRING,
    country STRING, agent STRING, mnemonic STRING, entity_id BIGINT, entity_name STRING,
    item_sum BIGINT, amount_sum DECIMAL(38,2), usd_sum DECIMAL(38,2)
"""

WIDE_TRADES = """
    SELECT trade_id, business_date, source_code, t.account_id, t.amount,
           d.trade_type, d.owner_code, m.country, m.agent, a.mnemonic
    FROM IDENTIFIER(:trades) t
    JOIN IDENTIFIER(:trade_details) d USING (trade_id, business_date, source_code)
    LEFT JOIN IDENTIFIER(:accounts) a ON a.account_id = t.account_id
    LEFT JOIN IDENTIFIER(:markets) m ON m.market_key = t.market_key AND m.country <> 'Dummy'
"""

WEEKLY_TOTALS_SCRIPT = """
    CREATE TABLE IDENTIFIER(:totals) (
        weeks_back INT, source_code STRING, processing_day STRING, week_ending DATE,
        trade_count BIGINT, usd_sum DECIMAL(38,2)
    ) USING parquet;

    -- Unless the caller names the processing day, it is the newest business date.
    INSERT INTO IDENTIFIER(:totals)
    WITH processing AS (
        SELECT coalesce(:processing_day, max(business_date)) AS day FROM IDENTIFIER(:trades)
    ), weekly AS (
        SELECT datediff((SELECT day FROM processing), business_date) DIV 7 AS weeks_back,
               source_code, count(*) AS trade_count, sum(usd_amount) AS usd_sum
        FROM IDENTIFIER(:trades)
        WHERE business_date > (SELECT day - 28 FROM processing)
          AND business_date <= (SELECT day FROM processing)
        GROUP BY ALL
    )
    SELECT weeks_back, source_code, date_format((SELECT day FROM processing), 'yyyyMMdd'),
           (SELECT day FROM processing) - 7 * int(weeks_back), trade_count, usd_sum
    FROM weekly;
"""

COUNTRIES = (
    "SELECT DISTINCT country FROM IDENTIFIER(:markets) WHERE country IS NOT NULL"
)


def copy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append June-September FXQ trades to the replica, casting columns to the replica's types."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.replica()
    ferry.copy_query(
        spark, SUMMER_FX_TRADES, target.name, parameters=sandbox.views("trades")
    )
    return target.read()


def copy_query_create_target(
    spark: SparkSession, data_dir: str, subpartition: str = "P20241210_ORBIT"
) -> DataFrame:
    """Create and load a table from a query over one subpartition of ``fail_history``."""
    sandbox = Sandbox(spark, data_dir)
    fails = sandbox.source("fail_history")
    target = sandbox.table("ledger_amounts")
    partitions = find_partitions(
        fails, SUBPARTITION, F.col(SUBPARTITION) == subpartition
    )
    parameters = {"fails": sandbox.view("fails", fails.read(partitions))}
    ferry.copy_query(
        spark, LEDGER_AMOUNTS, target, parameters=parameters, mode="create"
    )
    return target.read()


def copy_query_with_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a query with four sets of table and filter parameters, appending to one target."""
    sandbox = Sandbox(spark, data_dir)
    views = sandbox.views("trades", "trades_replica")
    columns = "run_no INT, trade_id BIGINT, business_date DATE, source_code STRING"
    target = sandbox.table("runs").create(
        ferry.declare(f"{columns}, amount DECIMAL(19,2)")
    )
    runs = [
        ("trades", 2024, "ORBIT"),
        ("trades", 2023, "KESTREL"),
        ("trades_replica", 2024, "ORBIT"),
        ("trades", 2024, "O'RBIT"),
    ]
    for run_no, (table, year, source) in enumerate(runs, start=1):
        parameters = {
            "run_no": run_no,
            "table": views[table],
            "year": year,
            "source": source,
        }
        ferry.copy_query(spark, EARLY_OCTOBER_OF_FEED, target, parameters=parameters)
    return target.read()


def copy_query_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy September's trades and trade details in parallel, and count both by date and source."""
    sandbox = Sandbox(spark, data_dir)
    table_pairs = []
    for name, view in sandbox.views("trades", "trade_details").items():
        september_view = ferry.View.of_query(spark, SEPTEMBER_ROWS, {"table": view})
        table_pairs.append(
            (september_view, sandbox.table(name).create(september_view.schema))
        )
    ferry.copy_tables(
        table_pairs, mode="replace", match="name", workers=len(table_pairs)
    )

    trades, details = (target.read() for _, target in table_pairs)
    return (
        trades.withColumn("is_trade", F.lit(True))
        .unionByName(
            details.withColumn("is_trade", F.lit(False)), allowMissingColumns=True
        )
        .groupBy("business_date", "source_code")
        .agg(
            F.count_if("is_trade").alias("trade_rows"),
            F.count_if(~F.col("is_trade")).alias("detail_rows"),
            F.sum("amount").cast("decimal(38,2)").alias("amount_sum"),
        )
    )


def copy_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy only the latest version of the management hierarchy."""
    sandbox = Sandbox(spark, data_dir)
    segments = sandbox.source("segments")
    target = sandbox.table("segments").create(segments.schema)
    parameters = {"table": sandbox.view("segments", segments.read())}
    ferry.copy_query(spark, LATEST_VERSION, target, parameters=parameters)
    return target.read()


def copy_settlement_report(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Load a year's settlement volumes, aggregated from two fact tables and five dimensions."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("settlement_volumes").create(
        ferry.declare(SETTLEMENT_COLUMNS)
    )
    dimensions = ["assets", "markets", "accounts", "entity_xref", "entities"]
    parameters = {"year": year, **sandbox.views("trades", "trade_details", *dimensions)}
    ferry.copy_query(spark, SETTLEMENT_VOLUMES, target, parameters=parameters)
    return target.read()


def build_wide_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized table of trades, their details, and any matching market and account."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("wide_trades")
    parameters = sandbox.views("trades", "trade_details", "markets", "accounts")
    ferry.copy_query(spark, WIDE_TRADES, target, parameters=parameters, mode="create")
    return target.read()


def sql_step_update_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the replica in place: delete manual and expired rows, then mask failed trades."""
    table = Sandbox(spark, data_dir).replica()
    ferry.delete_rows(table, "load_tag = 'MANUAL' OR business_date < DATE '2023-10-01'")
    ferry.update_rows(
        table, "category = 'Fails'", {"account_id": "NULL", "load_tag": "'MASKED'"}
    )
    return table.read()


def _aggregate_trades_by_currency(
    trades: DataFrame, markets: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate trades by country and currency, pre-aggregating by market to reduce join input."""
    market_totals = trades.groupBy("market_key", "currency").agg(
        F.count("*").alias("trades"), F.sum("amount").alias("amount")
    )
    return (
        markets.join(countries, "country", "left_semi")
        .select("country", "market_key")
        .distinct()
        .join(market_totals, "market_key")
        .groupBy("country", "currency")
        .agg(F.sum("trades").alias("trade_count"), F.sum("amount").alias("amount_sum"))
    )
