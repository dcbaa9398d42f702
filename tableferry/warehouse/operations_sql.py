"""DuckDB SQL for the expected results of the audited job and the post-load check queries."""

AUDITED_STEPS = """
    SELECT *, 'ERROR' AS job_status FROM (
        SELECT 'dollars' AS step_name, 'OK' AS status, count(*) AS num_rows
        FROM trades WHERE currency = 'USD' AND year(business_date) = 2024
        UNION ALL
        SELECT 'pounds', 'OK', count(*)
        FROM trades WHERE currency = 'GBP' AND year(business_date) = 2024
        UNION ALL
        SELECT 'missing', 'ERROR', NULL
        UNION ALL
        SELECT 'fails', 'OK', count(*) FROM fail_history
    )
"""

LOGGED_STATEMENTS = """
    SELECT step_name, 'OK' AS status, num_rows::INT AS num_rows, count_star FROM (
        SELECT 'count_all' AS step_name, 1 AS num_rows, count(*) AS count_star FROM trades
        UNION ALL SELECT 'count_gbp', 1, count(*) FROM trades WHERE currency = 'GBP'
        UNION ALL SELECT 'lookup', least(count(*), 100), NULL FROM trades WHERE trade_id = 101652
        UNION ALL SELECT 'page', least(count(*), 500), NULL FROM trades WHERE trade_id > 101652
        UNION ALL SELECT 'top', least(count(*), 500), NULL FROM trades WHERE currency = 'GBP'
    )
"""

SMALLEST_STERLING_TRADES = """
    SELECT row_number() OVER (ORDER BY amount NULLS LAST, trade_id, business_date)::INT AS row_no,
           trade_id, business_date, amount
    FROM trades WHERE currency = 'GBP' QUALIFY row_no <= 500
"""

PAGE_OF_TRADES = """
    SELECT row_number() OVER (ORDER BY trade_id, business_date, amount NULLS LAST)::INT AS row_no,
           trade_id // 72 AS slot, trade_id, business_date, amount
    FROM trades WHERE slot > 1400 QUALIFY row_no <= 500
"""

ROWS_OF_ONE_TRADE = """
    SELECT trade_id, business_date, created_ts, amount FROM trades WHERE trade_id = 101652
    ORDER BY business_date, created_ts NULLS LAST, amount NULLS LAST LIMIT 100
"""
