"""DuckDB SQL for the expected results of the data quality and schema inspections."""

from tableferry.warehouse.tables import DECLARED_LENGTHS
from tableferry.warehouse.tables_sql import (
    REPLICA_WITH_PARTITION_NAMES,
    TRADES_WITH_PARTITION_NAMES,
    SHARED_COLUMNS,
)

_COUNTS = f"""(
    SELECT partition_name, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
           coalesce(t.tagged, 0) AS tagged
    FROM (SELECT partition_name, count(*) AS n FROM {TRADES_WITH_PARTITION_NAMES} GROUP BY ALL) s
    FULL JOIN (
        SELECT partition_name, count(*) AS n, count(load_tag) AS tagged
        FROM {REPLICA_WITH_PARTITION_NAMES} GROUP BY ALL
    ) t USING (partition_name)
)"""

COUNT_DIFFERENCES = f"""
    SELECT *, target_rows - source_rows AS difference,
           CASE WHEN target_rows = source_rows THEN 'equal' WHEN target_rows = 0 THEN 'missing'
                WHEN source_rows = 0 THEN 'extra' ELSE 'differs' END AS verdict
    FROM (
        SELECT partition_name, source_rows, target_rows FROM {_COUNTS}
        UNION ALL
        SELECT 'ALL', (SELECT count(*) FROM trades), (SELECT count(*) FROM trades_replica)
    )
"""

ROW_DIFFERENCES = f"""
    SELECT {SHARED_COLUMNS}, count(*) FILTER (side = 'source') AS source_rows,
           count(*) FILTER (side = 'target') AS target_rows
    FROM (
        SELECT {SHARED_COLUMNS}, 'source' AS side FROM trades
        UNION ALL
        SELECT {SHARED_COLUMNS}, 'target' FROM trades_replica
    )
    GROUP BY {SHARED_COLUMNS} HAVING source_rows <> target_rows
"""

PARTITION_REPAIRS = f"""
    WITH originals AS (SELECT partition_name, {SHARED_COLUMNS} FROM {TRADES_WITH_PARTITION_NAMES}),
    copies AS (SELECT partition_name, {SHARED_COLUMNS} FROM {REPLICA_WITH_PARTITION_NAMES}),
    unequal AS (
        (FROM originals EXCEPT ALL FROM copies) UNION ALL (FROM copies EXCEPT ALL FROM originals)
    ), decided AS (
        SELECT *, CASE WHEN source_rows = 0 THEN 'target_only'
                       WHEN partition_name IN (SELECT partition_name FROM unequal) THEN 'recopied'
                       ELSE 'kept' END AS action
        FROM {_COUNTS}
    )
    SELECT partition_name, action, target_rows AS rows_before,
           CASE WHEN action = 'recopied' THEN source_rows ELSE target_rows END AS rows_after,
           CASE WHEN action = 'recopied' THEN 0 ELSE tagged END AS tagged_after
    FROM decided
"""

REPLICA_DUPLICATE_COUNTS = (
    "SELECT *, count(*) AS copies FROM trades_replica GROUP BY ALL"
)

_KEY = "trade_id, business_date, source_code"
_KEY_CHECKS = {
    "repeated_key": (_KEY, f"trades QUALIFY count(*) OVER (PARTITION BY {_KEY}) > 1"),
    "no_details": (_KEY, f"trades ANTI JOIN trade_details USING ({_KEY})"),
    "no_trade": (_KEY, f"trade_details ANTI JOIN trades USING ({_KEY})"),
    "unknown_account": ("account_id", "trades ANTI JOIN accounts USING (account_id)"),
    "unknown_asset": ("asset_key", "trades ANTI JOIN assets USING (asset_key)"),
    "unknown_market": ("market_key", "trades ANTI JOIN markets USING (market_key)"),
    "unknown_entity": ("entity_key", "trades ANTI JOIN entity_xref USING (entity_key)"),
}

KEY_VIOLATIONS = "UNION ALL".join(f"""
    SELECT '{check}' AS check_name, count(*) AS row_count, count(DISTINCT checked) AS key_count
    FROM (SELECT ({key}) AS checked FROM {from_clause}) WHERE checked IS NOT NULL
    """ for check, (key, from_clause) in _KEY_CHECKS.items())

_MATCHED_ROWS = f"""
    (FROM trades QUALIFY count(*) OVER (PARTITION BY {_KEY}) = 1) s
    JOIN (FROM trades_replica QUALIFY count(*) OVER (PARTITION BY {_KEY}) = 1) t USING ({_KEY})
"""

CHANGED_VALUE_COUNTS = "UNION ALL".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS paired_keys,
           count(*) FILTER (s.{name}::VARCHAR IS DISTINCT FROM t.{name}::VARCHAR) AS changed_values,
           count(s.{name}) FILTER (t.{name} IS NULL) AS lost_values
    FROM {_MATCHED_ROWS}
    """
    for name in "category event_type account_id currency item_count amount created_ts".split()
)

TEXT_PROFILES = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {length} AS declared_length,
           max(length({name}))::INT AS longest,
           count(*) FILTER (length({name}) > {length}) AS too_long_rows,
           count(*) - count({name}) AS null_rows, count(*) FILTER ({name} = '') AS empty_rows,
           count(*) FILTER ({name} LIKE '% ') AS padded_rows
    FROM {table}
    """
    for table in ("trades", "trade_details", "fail_history", "accounts")
    for name, length in DECLARED_LENGTHS[table].items()
)

_SOURCE_TARGET_CTES = """
    WITH s AS (SELECT * FROM column_catalog WHERE db_name = 'PROD'),
    t AS (SELECT * FROM column_catalog WHERE db_name = 'TEST')
"""
_TYPES_MATCH = "s.data_type = t.data_type AND s.data_length = t.data_length"

COLUMN_DRIFT = f"""
    {_SOURCE_TARGET_CTES}
    SELECT owner_name, table_name, column_name, s.data_type AS source_type,
           s.data_length AS source_length, t.data_type AS target_type,
           t.data_length AS target_length,
           CASE WHEN t.db_name IS NULL THEN 'source_only' WHEN s.db_name IS NULL THEN 'target_only'
                WHEN {_TYPES_MATCH} THEN 'same' ELSE 'changed' END AS drift
    FROM s FULL JOIN t USING (owner_name, table_name, column_name)
"""

_BASIC_TYPES = "('VARCHAR2', 'CHAR', 'LONG', 'NUMBER', 'DATE')"

# DuckDB maps case one character to one, so replace the sharp s (uppercase "SS") explicitly.
TABLE_COPY_PLANS = f"""
    {_SOURCE_TARGET_CTES}, counted AS (
        SELECT owner_name, table_name,
               upper(replace(owner_name || '.' || table_name, 'ß', 'ss')) AS qualified_name,
               count(*) AS source_columns, count(t.db_name) AS name_columns,
               count(*) FILTER ({_TYPES_MATCH}) AS strict_columns,
               count(*) FILTER (s.data_type IN {_BASIC_TYPES} AND t.data_type IN {_BASIC_TYPES})
                   AS basic_columns,
               (sum(1::BIGINT + CASE WHEN s.data_type IN ('DATE', 'TIMESTAMP(6)') THEN 28
                                     WHEN s.data_type = 'TIMESTAMP(6) WITH LOCAL TIME ZONE' THEN 30
                                     ELSE s.data_length END) FILTER ({_TYPES_MATCH}) - 1)::BIGINT
                   AS line_length
        FROM s LEFT JOIN t USING (owner_name, table_name, column_name)
        GROUP BY owner_name, table_name
    )
    SELECT *, CASE WHEN (owner_name, table_name) NOT IN (SELECT owner_name, table_name FROM t)
                   THEN 'no_target'
                   WHEN strict_columns = 0 THEN 'no_shared_column'
                   WHEN line_length > 32767 THEN 'too_wide' ELSE 'ok' END AS verdict
    FROM counted
"""

FIELD_POSITIONS = """
    WITH sized AS (
        SELECT owner_name, table_name, column_name,
               CASE data_type WHEN 'NUMBER' THEN 32 WHEN 'TIMESTAMP(6)' THEN 28
                              ELSE data_length END AS width
        FROM column_catalog WHERE db_name = 'PROD'
    )
    SELECT *, (sum(width) OVER so_far - width + 1)::BIGINT AS start_pos,
           (sum(width) OVER so_far)::BIGINT AS end_pos
    FROM sized WINDOW so_far AS (PARTITION BY owner_name, table_name ORDER BY column_name)
"""
