"""Expected results of the database jobs, in DuckDB SQL."""

from tableferry.warehouse.tables_sql import (
    REPLICA_PROJECTION,
    REPLICA_WITH_PARTITION_NAMES,
    TRADES_WITH_PARTITION_NAMES,
)

ACCOUNTS_IN_TEST_DATABASE = """
    SELECT * EXCLUDE (customer_code), NULL::VARCHAR AS load_tag FROM accounts
"""

ACCOUNTS_IN_WAREHOUSE = """
    SELECT account_id AS acct_no, customer_code AS cust_cd, mnemonic AS short_nm,
           account_name AS long_nm, opened_on::TIMESTAMP AS open_ts,
           credit_limit::DECIMAL(21,4) AS limit_amt, created_ts AS load_ts
    FROM accounts
"""

VOLUMES_BY_DAY = """
    SELECT business_date, source_code, currency, count(*) AS trade_count,
           sum(item_count)::BIGINT AS item_sum, sum(usd_amount)::DECIMAL(29,2) AS usd_sum
    FROM trades GROUP BY ALL
"""

LARGE_LIMITS_BY_YEAR = """
    SELECT year(opened_on)::INT AS opened_year, count(*) AS account_count,
           min(account_id) AS low_id, max(account_id) AS high_id, max(credit_limit) AS top_limit
    FROM accounts WHERE credit_limit >= 1000 GROUP BY ALL
"""

ACCOUNTS_IN_EIGHT_SHARDS = """
    SELECT account_id, ntile(8) OVER (ORDER BY account_id)::INT AS shard_no, opened_on, credit_limit
    FROM accounts
"""

# Derby ignores trailing spaces in string comparisons.
BOOKING_DELAYS = """
    SELECT rtrim(trade_type, ' ') AS trade_type,
           (abs(sign(item_count))::BIGINT << (length(bin(abs(item_count))) - 1)) AS lot_band,
           count(*) AS trade_count,
           max(date_sub('hour', t.business_date::TIMESTAMP, created_ts)) AS longest_delay_hours
    FROM trades t
    JOIN trade_details d ON d.trade_id = t.trade_id AND d.business_date = t.business_date
     AND rtrim(d.source_code, ' ') = rtrim(t.source_code, ' ')
    GROUP BY ALL
"""

REPLICA_WITH_SECOND_HALVES = f"""
    WITH chosen AS (
        FROM {TRADES_WITH_PARTITION_NAMES} WHERE regexp_full_match(partition_name, '(SEP|OCT|DEC)_2[34]2')
    )
    FROM {REPLICA_WITH_PARTITION_NAMES} WHERE partition_name NOT IN (SELECT partition_name FROM chosen)
    UNION ALL
    SELECT partition_name, {REPLICA_PROJECTION} FROM chosen
"""

OCTOBER_BOOKING_OUTCOMES = """
    SELECT 'target' AS held_in, trade_id, business_date, source_code, amount, created_ts, load_tag
    FROM trades_replica WHERE strftime(created_ts, '%Y%m') IS DISTINCT FROM '202410'
    UNION ALL
    SELECT CASE WHEN strftime(created_ts, '%Y%m') = '202410' THEN 'target' ELSE 'rejects' END,
           trade_id, business_date, source_code, amount, created_ts, NULL
    FROM trades WHERE business_date BETWEEN '2024-10-16' AND '2024-10-31'
"""

ALL_ACCOUNTS = "FROM accounts"

FAILS_AFTER_WRITE_OFF = """
    SELECT * REPLACE (
        CASE WHEN amount < 1000 THEN 'desk''s write-off; see :cutoff'
             ELSE coalesce(remark, 'none; see :label') END AS remark)
    FROM fail_history WHERE report_date >= '2024-11-25'
"""


def _build_load_counts_sql(
    name: str, action: str = "created", source: str = "true", before: str = "false"
) -> str:
    return f"""
        SELECT '{name}' AS table_name, '{action}' AS action,
               count(*) FILTER ({source}) AS source_rows, count(*) FILTER ({before}) AS rows_before,
               count(*) AS rows_after, coalesce(sum(nulls), 0)::BIGINT AS nulls_after
        FROM (
            SELECT *, len(texts) - list_count(texts) AS nulls
            FROM (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM {name})
        )
    """


LOADED_TABLE_COUNTS = "UNION ALL".join(
    [
        _build_load_counts_sql(
            "accounts", "replaced", before="opened_on < '2020-01-01'"
        ),
        _build_load_counts_sql(
            "trades_replica", "target_only", source="false", before="true"
        ),
        *map(
            _build_load_counts_sql,
            [
                "fail_history",
                "assets",
                "markets",
                "entity_xref",
                "entities",
                "segments",
            ],
        ),
    ]
)
