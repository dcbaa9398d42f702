"""DuckDB SQL for the expected results of the partition copy jobs."""

from tableferry.warehouse.tables_sql import (
    REPLICA_PROJECTION,
    REPLICA_WITH_PARTITION_NAMES,
    TRADES_WITH_PARTITION_NAMES,
    REPORT_DAY_PARTITION_NAME,
)

REPLICA_WITH_LUMEN_QUARTER = f"""
    WITH chosen AS (
        SELECT * FROM {TRADES_WITH_PARTITION_NAMES} WHERE regexp_full_match(partition_name, '(OCT|NOV|DEC)_24[12]')
    )
    SELECT * FROM {REPLICA_WITH_PARTITION_NAMES} WHERE partition_name NOT IN (SELECT partition_name FROM chosen)
    UNION ALL
    SELECT partition_name, {REPLICA_PROJECTION} FROM chosen WHERE source_code = 'LUMEN'
"""

REPLICA_WITH_EARLY_AUGUST = f"""
    SELECT * FROM {REPLICA_WITH_PARTITION_NAMES}
    UNION ALL
    SELECT partition_name, {REPLICA_PROJECTION} FROM {TRADES_WITH_PARTITION_NAMES} WHERE partition_name = 'AUG_241'
"""

REPLICA_WITH_DECEMBER_FEEDS = f"""
    WITH chosen AS (
        SELECT partition_name || '_' || source_code AS subpartition_name, * FROM {TRADES_WITH_PARTITION_NAMES}
        WHERE regexp_matches(subpartition_name, 'DEC_24[12]_(FXQ|LUMEN)')
    ), before AS (
        SELECT partition_name || '_' || source_code AS subpartition_name, * EXCLUDE (partition_name)
        FROM {REPLICA_WITH_PARTITION_NAMES}
    )
    SELECT * FROM before WHERE subpartition_name NOT IN (SELECT subpartition_name FROM chosen)
    UNION ALL
    SELECT subpartition_name, {REPLICA_PROJECTION} FROM chosen WHERE business_date < DATE '2024-12-11'
"""

_EARLY_DOLLARS = (
    "currency = 'USD' AND business_date BETWEEN '2024-01-10' AND '2024-04-15'"
)

REPLICA_WITH_EARLY_DOLLARS = f"""
    WITH chosen AS (
        SELECT * FROM {TRADES_WITH_PARTITION_NAMES} WHERE regexp_full_match(partition_name, '(JAN|FEB|MAR)_24[12]')
    )
    SELECT * FROM {REPLICA_WITH_PARTITION_NAMES}
    WHERE (partition_name IN (SELECT partition_name FROM chosen) AND {_EARLY_DOLLARS}) IS NOT TRUE
    UNION ALL
    SELECT partition_name, {REPLICA_PROJECTION} FROM chosen WHERE {_EARLY_DOLLARS}
"""

REPLICA_WITH_RECENT_PARTITIONS = f"""
    WITH chosen AS (
        SELECT * FROM {TRADES_WITH_PARTITION_NAMES}
        WHERE partition_name IN ('NOV_242', 'DEC_241', 'DEC_242', 'JAN_251')
    )
    SELECT * FROM {REPLICA_WITH_PARTITION_NAMES} WHERE partition_name NOT IN (SELECT partition_name FROM chosen)
    UNION ALL
    SELECT partition_name, {REPLICA_PROJECTION} FROM chosen
"""

LATE_NOVEMBER_OUTCOMES = f"""
    SELECT trade_id, business_date, source_code, amount, created_ts,
           CASE WHEN strftime(created_ts, '%Y%m') = '202411' THEN 'loaded'
                ELSE 'rejected' END AS outcome
    FROM {TRADES_WITH_PARTITION_NAMES} WHERE partition_name = 'NOV_242'
"""

MONTHLY_FEED_COUNTS = f"""
    SELECT subpartition_name, count(*) AS row_count
    FROM (
        SELECT strftime(business_date, 'M%Y%m_') || source_code AS subpartition_name
        FROM trades_replica WHERE subpartition_name <> 'M202412_ORBIT'
        UNION ALL
        SELECT if(strftime(business_date, '%Y%m') = '202412', 'M202412_ORBIT', 'REJECTED')
        FROM {TRADES_WITH_PARTITION_NAMES} WHERE partition_name IN ('NOV_242', 'DEC_242') AND source_code = 'ORBIT'
    )
    GROUP BY subpartition_name
"""

FAILS_WITH_PARTITION_NAMES = (
    f"SELECT *, {REPORT_DAY_PARTITION_NAME} AS partition_name FROM fail_history"
)

REPLICA_WITH_EARLY_NOVEMBER = f"""
    SELECT * FROM {REPLICA_WITH_PARTITION_NAMES} WHERE partition_name <> 'NOV_241'
    UNION ALL
    SELECT partition_name, {REPLICA_PROJECTION} FROM {TRADES_WITH_PARTITION_NAMES} WHERE partition_name = 'NOV_241'
"""

ROWS_AFTER_EXCHANGE = f"""
    SELECT CASE WHEN business_date BETWEEN '2024-12-01' AND '2024-12-15' THEN 'staging'
                ELSE 'target' END AS held_in, *
    FROM trades_replica
    UNION ALL
    SELECT 'target', {REPLICA_PROJECTION} FROM trades
    WHERE business_date BETWEEN '2024-12-01' AND '2024-12-15'
"""

PARTITIONS_BY_ATTEMPT = f"""
    SELECT partition_name, CASE WHEN min(business_date) < '2024-07-01' THEN 1 ELSE 2 END AS attempt,
           count(*) AS row_count, sum(amount) AS amount_sum
    FROM {TRADES_WITH_PARTITION_NAMES} GROUP BY partition_name
"""
