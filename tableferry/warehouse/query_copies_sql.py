"""DuckDB SQL for the expected results of the SQL-driven jobs."""

REPLICA_WITH_SUMMER_FX = """
    SELECT * FROM trades_replica
    UNION ALL
    SELECT trade_id, business_date, source_code, category, event_type, account_id, currency,
           item_count::VARCHAR, amount, created_ts, NULL
    FROM trades
    WHERE business_date BETWEEN '2024-06-01' AND '2024-09-30'
      AND starts_with(source_code, 'FXQ') AND ends_with(source_code, 'I')
"""

LEDGER_AMOUNTS_OF_ONE_DAY = """
    SELECT ledger_account AS account_number, fail_id, amount FROM fail_history
    WHERE report_date = '2024-12-10' AND source_code = 'ORBIT'
"""

_RUNS = [
    ("trades", 2024, "ORBIT"),
    ("trades", 2023, "KESTREL"),
    ("trades_replica", 2024, "ORBIT"),
    ("trades", 2024, "O''RBIT"),
]

EARLY_OCTOBER_RUNS = "UNION ALL".join(f"""
    SELECT {run_no} AS run_no, trade_id, business_date, source_code, amount FROM {table}
    WHERE business_date BETWEEN '{year}-10-01' AND '{year}-10-15' AND source_code = '{source}'
    """ for run_no, (table, year, source) in enumerate(_RUNS, start=1))

SEPTEMBER_COUNTS = """
    WITH facts AS (
        SELECT business_date, source_code, count(*) AS n, sum(amount) AS amount_sum
        FROM trades GROUP BY ALL
    ), details AS (
        SELECT business_date, source_code, count(*) AS n FROM trade_details GROUP BY ALL
    )
    SELECT business_date, source_code, coalesce(facts.n, 0) AS trade_rows,
           coalesce(details.n, 0) AS detail_rows, amount_sum
    FROM facts FULL JOIN details USING (business_date, source_code)
    WHERE business_date BETWEEN '2024-09-01' AND '2024-09-30'
"""

NEWEST_SEGMENTS = "SELECT * FROM segments QUALIFY version_no = max(version_no) OVER ()"

SETTLEMENT_VOLUMES_2024 = """
    SELECT business_date, source_code, event_type, currency, trade_type, owner_code, trade_status,
           level_0, level_1, level_2, country, agent, mnemonic, entities.entity_id, entity_name,
           sum(item_count)::BIGINT AS item_sum, sum(amount) AS amount_sum,
           sum(usd_amount) AS usd_sum
    FROM trades
    JOIN trade_details USING (trade_id, business_date, source_code)
    JOIN assets USING (asset_key)
    LEFT JOIN (
        SELECT * FROM markets WHERE country <> 'Dummy' AND agent NOT IN ('CONTROL', 'DUMMY AGENT')
    ) USING (market_key)
    LEFT JOIN (
        SELECT * FROM accounts WHERE mnemonic NOT IN ('CCPNORTH', 'CCPSOUTH')
    ) USING (account_id)
    LEFT JOIN entity_xref USING (entity_key)
    LEFT JOIN entities ON entities.entity_id = entity_xref.entity_id
    WHERE year(business_date) = 2024 AND source_code IN ('ORBIT', 'KESTREL')
      AND category = 'Volumes' AND event_type <> 'Hand Ticket'
      AND trade_type IN ('BUY', 'SELL', 'PURCHASE', 'SALE') AND owner_code <> 'Prime Brokerage'
      AND level_0 IN ('Equity', 'Fixed Income')
    GROUP BY ALL
"""

TRADES_WITH_DIMENSIONS = """
    SELECT trade_id, business_date, source_code, account_id, amount, trade_type, owner_code,
           country, agent, mnemonic
    FROM trades
    JOIN trade_details USING (trade_id, business_date, source_code)
    LEFT JOIN (SELECT * FROM markets WHERE country <> 'Dummy') USING (market_key)
    LEFT JOIN accounts USING (account_id)
"""

LAST_FOUR_WEEKS = """
    WITH dated AS (SELECT *, max(business_date) OVER () AS newest FROM trades),
    aged AS (SELECT *, ((newest - business_date) // 7)::INT AS weeks_back FROM dated)
    SELECT weeks_back, source_code, strftime(newest, '%Y%m%d') AS processing_day,
           newest - 7 * weeks_back AS week_ending, count(*) AS trade_count,
           sum(usd_amount) AS usd_sum
    FROM aged WHERE weeks_back < 4 GROUP BY ALL
"""

CLEANED_REPLICA = """
    SELECT * REPLACE (
        CASE WHEN category = 'Fails' THEN NULL ELSE account_id END AS account_id,
        CASE WHEN category = 'Fails' THEN 'MASKED' ELSE load_tag END AS load_tag
    )
    FROM trades_replica
    WHERE trades_replica.load_tag IS DISTINCT FROM 'MANUAL' AND business_date >= '2023-10-01'
"""

CURRENCIES_BY_COUNTRY = """
    SELECT country,
           row_number() OVER (PARTITION BY country ORDER BY currency NULLS LAST)::INT AS row_no,
           currency, count(*) AS trade_count, sum(amount) AS amount_sum
    FROM trades
    JOIN (SELECT DISTINCT country, market_key FROM markets) USING (market_key)
    WHERE country IS NOT NULL
    GROUP BY country, currency
"""
