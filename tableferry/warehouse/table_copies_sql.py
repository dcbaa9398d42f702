"""DuckDB reference queries for the expected results of the table copy jobs."""

from tableferry.warehouse.tables_sql import REPLICA_PROJECTION

REPLICA_WITH_ALL_TRADES = f"""
    SELECT * FROM trades_replica UNION ALL SELECT {REPLICA_PROJECTION} FROM trades
"""

REPLICA_WITH_BASIC_COLUMNS = """
    SELECT * FROM trades_replica
    UNION ALL
    SELECT trade_id, business_date, source_code, category, event_type, account_id, currency,
           item_count::VARCHAR, amount, NULL, NULL
    FROM trades
"""

REPLICA_OF_VOLUMES = (
    f"SELECT {REPLICA_PROJECTION} FROM trades WHERE category = 'Volumes'"
)

FIRST_LOAD_OUTCOMES = """
    SELECT 'fresh' AS target_name, 'loaded' AS outcome, 0::BIGINT AS rows_before,
           count(*) AS rows_after, sum(amount) AS amount_sum
    FROM trades
    UNION ALL
    SELECT 'filled', if(count(*) > 0, 'refused', 'loaded'), count(*),
           if(count(*) > 0, count(*), (SELECT count(*) FROM trades)),
           if(count(*) > 0, sum(amount), (SELECT sum(amount) FROM trades))
    FROM trades_replica
"""

REPLICA_WITH_RECENT_ROWS = f"""
    SELECT * FROM trades_replica WHERE created_ts IS NULL OR created_ts <= TIMESTAMP '2024-12-30'
    UNION ALL
    SELECT {REPLICA_PROJECTION} FROM trades WHERE created_ts > TIMESTAMP '2024-12-30'
"""

ALL_TRADE_DETAILS = "SELECT * FROM trade_details"

ALL_TRADES = "SELECT * FROM trades"

_FIRST_COLUMNS = {
    "trades": "trade_id",
    "trade_details": "trade_id",
    "fail_history": "fail_id",
    "accounts": "account_id",
    "assets": "asset_key",
    "markets": "market_key",
    "entity_xref": "entity_key",
    "entities": "entity_id",
}

REFRESHED_TABLE_COUNTS = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_written, count(*) AS rows_after,
           count(DISTINCT {key}) AS keys_after
    FROM {table}
    """ for table, key in _FIRST_COLUMNS.items())

FAILS_WITH_REJECT_REASONS = """
    SELECT fail_id, report_date, account_id, amount, remark,
           CASE WHEN account_id IS NULL THEN 'missing_account'
                WHEN abs(amount) >= 10000000 THEN 'amount_too_large'
                WHEN length(remark) > 300 THEN 'remark_too_long' END AS reason
    FROM fail_history
"""

REPLICA_WITH_NEWEST_VERSIONS = f"""
    SELECT * FROM trades_replica ANTI JOIN trades USING (trade_id, business_date, source_code)
    UNION ALL
    SELECT {REPLICA_PROJECTION} FROM trades
    QUALIFY row_number() OVER (
        PARTITION BY trade_id, business_date, source_code
        ORDER BY created_ts DESC NULLS LAST, amount DESC NULLS LAST, account_id DESC NULLS LAST,
                 category DESC NULLS LAST, currency DESC NULLS LAST
    ) = 1
"""

RELATED_KEY_COUNTS = """
    WITH RECURSIVE quarter AS (
        FROM trades WHERE business_date BETWEEN '2024-10-01' AND '2024-12-31'
    ), mapped AS (
        FROM entity_xref SEMI JOIN quarter USING (entity_key)
    ), nodes AS (
        SELECT row_id, version_no, trim(child, ' ') AS node, nullif(trim(parent, ' '), '') AS above
        FROM segments
    ), needed(version_no, node) AS (
        SELECT version_no, node FROM nodes SEMI JOIN quarter ON node = segment_key
        UNION
        SELECT version_no, above FROM nodes JOIN needed USING (version_no, node)
    ), copied(table_name, key_text) AS (
        SELECT 'trades', trade_id::VARCHAR FROM quarter
        UNION ALL SELECT 'trade_details', trade_id
        FROM trade_details SEMI JOIN quarter USING (trade_id, business_date, source_code)
        UNION ALL SELECT 'accounts', account_id FROM accounts SEMI JOIN quarter USING (account_id)
        UNION ALL SELECT 'assets', asset_key FROM assets SEMI JOIN quarter USING (asset_key)
        UNION ALL SELECT 'markets', market_key FROM markets SEMI JOIN quarter USING (market_key)
        UNION ALL SELECT 'entity_xref', entity_key FROM mapped
        UNION ALL SELECT 'entities', entity_id FROM entities SEMI JOIN mapped USING (entity_id)
        UNION ALL SELECT 'segments', row_id FROM nodes SEMI JOIN needed USING (version_no, node)
    )
    SELECT *, count(*) AS row_count FROM copied GROUP BY ALL
"""
