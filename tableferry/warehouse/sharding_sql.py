"""DuckDB SQL for the expected results of the shard plans."""

from tableferry.warehouse.tables_sql import TRADES_WITH_PARTITION_NAMES

EQUAL_COUNT_SHARDS = """
    SELECT shard_no, min(trade_id) AS low_id, max(trade_id) AS high_id, count(*) AS row_count
    FROM (SELECT trade_id, ntile(20) OVER (ORDER BY trade_id)::INT AS shard_no FROM trades)
    GROUP BY shard_no
"""

EQUAL_WEIGHT_SHARDS = """
    WITH units AS (
        SELECT account_id, count(*) AS weight FROM trades WHERE account_id IS NOT NULL GROUP BY ALL
    ), placed AS (
        SELECT *, (100 * sum(weight) OVER (ORDER BY account_id) - 1) // (5 * sum(weight) OVER ())
                  AS shard_no
        FROM units
    )
    SELECT shard_no::INT AS shard_no, min(account_id) AS first_account,
           max(account_id) AS last_account, arg_max(weight, account_id) AS last_weight,
           count(*) AS account_count, sum(weight)::BIGINT AS weight_sum
    FROM placed GROUP BY ALL
"""

LOAD_TASKS = f"""
    WITH ids AS (
        SELECT trade_id, ntile(8) OVER (ORDER BY trade_id)::INT AS shard_no
        FROM (SELECT DISTINCT trade_id FROM trades)
    ), tasks AS (
        SELECT shard_no,
               unnest((SELECT list(DISTINCT partition_name) FROM {TRADES_WITH_PARTITION_NAMES})) AS partition_name,
               min(trade_id) AS low_id, max(trade_id) AS high_id
        FROM ids GROUP BY shard_no
    ), counts AS (
        SELECT shard_no, partition_name, count(*) AS n
        FROM {TRADES_WITH_PARTITION_NAMES} JOIN ids USING (trade_id) GROUP BY ALL
    )
    SELECT tasks.*, coalesce(n, 0) AS row_count
    FROM tasks LEFT JOIN counts USING (shard_no, partition_name)
"""
