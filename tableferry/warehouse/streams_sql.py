"""DuckDB SQL for the expected results of the streaming jobs after all input is processed."""

from tableferry.warehouse.file_loads_sql import VALIDATED_DEALS
from tableferry.warehouse.tables_sql import (
    REPLICA_PROJECTION,
    REPLICA_WITH_PARTITION_NAMES,
    TRADES_WITH_PARTITION_NAMES,
)

REPLICA_WITH_STREAMED_VOLUMES = f"""
    SELECT * FROM {REPLICA_WITH_PARTITION_NAMES}
    UNION ALL
    SELECT partition_name, {REPLICA_PROJECTION} FROM {TRADES_WITH_PARTITION_NAMES} WHERE category = 'Volumes'
"""

DEAL_FILE_TOTALS = f"""
    SELECT file_name, count(*) FILTER (is_good) AS rows_loaded,
           count(*) FILTER (NOT is_good) AS rows_rejected,
           sum(buy_amount) FILTER (is_good) AS amount_sum
    FROM {VALIDATED_DEALS} GROUP BY file_name
"""

LATEST_FAIL_STATES = """
    SELECT fail_id, report_date, updated_ts, amount,
           min(report_date) OVER (PARTITION BY fail_id) AS first_reported
    FROM fail_history
    QUALIFY row_number() OVER (
        PARTITION BY fail_id
        ORDER BY report_date DESC, updated_ts DESC NULLS LAST, amount DESC NULLS LAST
    ) = 1
"""

REPLICA_LAG = """
    SELECT business_date, source_code, source_rows, coalesce(copied, 0) AS target_rows,
           source_rows - target_rows AS rows_behind, newest_created
    FROM (
        SELECT business_date, source_code, count(*) AS source_rows,
               max(created_ts) AS newest_created
        FROM trades GROUP BY ALL
    )
    LEFT JOIN (
        SELECT business_date, source_code, count(*) AS copied FROM trades_replica GROUP BY ALL
    ) USING (business_date, source_code)
"""
