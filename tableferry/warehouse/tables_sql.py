"""DuckDB SQL fragments shared by the reference queries of several jobs."""

HALF_MONTH_PARTITION_NAME = """
    upper(strftime(business_date, '%b_%y')) || CASE WHEN day(business_date) <= 15 THEN 1 ELSE 2 END
"""
REPORT_DAY_PARTITION_NAME = "'P' || strftime(report_date, '%Y%m%d')"

TRADES_WITH_PARTITION_NAMES = (
    f"(SELECT {HALF_MONTH_PARTITION_NAME} AS partition_name, * FROM trades)"
)
REPLICA_WITH_PARTITION_NAMES = (
    f"(SELECT {HALF_MONTH_PARTITION_NAME} AS partition_name, * FROM trades_replica)"
)

SHARED_COLUMNS = """
    trade_id, business_date, source_code, category, account_id, currency, amount, created_ts
"""

# Project trades onto the replica schema, copying only columns that match in name, type and length.
REPLICA_PROJECTION = """
    trade_id, business_date, source_code, category, NULL::VARCHAR AS event_type, account_id,
    currency, NULL::VARCHAR AS item_count, amount, created_ts, NULL::VARCHAR AS load_tag
"""
