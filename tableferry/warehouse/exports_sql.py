"""DuckDB reference queries for the expected results of the export jobs."""

from tableferry.warehouse.tables_sql import REPORT_DAY_PARTITION_NAME

_TRADE_TEXT_COLUMNS = "source_code category event_type asset_key market_key entity_key segment_key currency note"
_FAIL_TEXT_COLUMNS = "source_code ledger_account remark"


def _format_date_sql(name: str) -> str:
    return f"upper(strftime({name}, '%d-%b-%Y 12.00.00 AM'))"


def _format_timestamp_sql(name: str) -> str:
    return f"upper(strftime({name}, '%d-%b-%Y %I.%M.%S.%f %p'))"


def _format_record_sql(separator: str, columns: str) -> str:
    """Build SQL for a delimited record, detecting dates and timestamps by column name suffix."""
    formatters = {"date": _format_date_sql, "ts": _format_timestamp_sql}
    fields = [
        formatters.get(name.split("_")[-1], str)(name) for name in columns.split()
    ]
    return "concat(" + f", '{separator}', ".join(fields) + ") AS record_text"


def _build_no_delimiter_predicate(separator: str, text_columns: str) -> str:
    """Build a predicate that is true if no column contains the separator or record terminator."""
    conditions = [
        f"contains({name}, '{separator}') OR contains({name}, '~' || chr(10))"
        for name in text_columns.split()
    ]
    return f"({' OR '.join(conditions)}) IS NOT TRUE"


_FAIL_FIELDS = (
    "fail_id report_date source_code account_id ledger_account amount updated_ts remark"
)
_TRADE_FIELDS = """
    trade_id business_date source_code category event_type asset_key market_key account_id
    entity_key segment_key currency item_count amount usd_amount created_ts note
"""

FAIL_RECORDS = f"""
    SELECT {_format_record_sql("`^|", _FAIL_FIELDS)} FROM fail_history WHERE {_build_no_delimiter_predicate("`^|", _FAIL_TEXT_COLUMNS)}
"""

ORBIT_RECORDS_WITH_HEADER = f"""
    SELECT 'header' AS kind, 'AMOUNT|TRADE_ID|BUSINESS_DATE|CURRENCY|NOTE' AS record_text
    UNION ALL
    SELECT 'record', {_format_record_sql("|", "amount trade_id business_date currency note")} FROM trades
    WHERE source_code = 'ORBIT' AND business_date BETWEEN '2024-07-01' AND '2024-12-31'
      AND {_build_no_delimiter_predicate("|", "currency note")}
"""

TRADE_RECORDS = f"""
    SELECT {_format_record_sql("#|", _TRADE_FIELDS)} FROM trades WHERE {_build_no_delimiter_predicate("#|", _TRADE_TEXT_COLUMNS)}
"""

FAIL_RECORDS_BY_DAY = f"""
    SELECT {REPORT_DAY_PARTITION_NAME} AS partition_name, {_format_record_sql("`^|", "fail_id source_code amount remark")}
    FROM fail_history
    WHERE regexp_full_match(partition_name, 'P20[0-9]{{5}}0')
      AND {_build_no_delimiter_predicate("`^|", "source_code remark")}
"""

LARGEST_FAILS_BY_DAY = f"""
    SELECT {REPORT_DAY_PARTITION_NAME} AS partition_name, fail_id, amount FROM fail_history
    QUALIFY row_number() OVER (
        PARTITION BY report_date ORDER BY amount DESC NULLS LAST, fail_id
    ) <= 50
"""

OVERLAPPING_FAIL_RECORDS = f"""
    WITH records AS (
        SELECT report_date, {_format_record_sql("|", "fail_id report_date amount")} FROM fail_history
    )
    SELECT 'header' AS kind, 'FAIL_ID|REPORT_DATE|AMOUNT' AS record_text
    UNION ALL SELECT 'record', record_text FROM records WHERE report_date < '2024-12-16'
    UNION ALL SELECT 'record', record_text FROM records WHERE report_date >= '2024-12-09'
"""

_EXPORTED_TEXT_COLUMNS = {
    "accounts": "customer_code mnemonic account_name",
    "trade_details": "source_code trade_type owner_code trade_status",
    "fail_history": _FAIL_TEXT_COLUMNS,
}

MANIFEST_ENTRIES = "UNION ALL".join(f"""
    SELECT table_name, ordinal_position::INT AS column_no, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'text' WHEN 'DATE' THEN 'date'
                          WHEN 'TIMESTAMP' THEN 'timestamp' ELSE 'number' END AS type_class,
           '`^|' AS field_separator,
           (SELECT count(*) FROM {table} WHERE {_build_no_delimiter_predicate("`^|", text_columns)}) AS record_count,
           (SELECT count(*) FROM {table} WHERE NOT ({_build_no_delimiter_predicate("`^|", text_columns)})) AS set_aside_count
    FROM information_schema.columns WHERE table_name = '{table}'
    """ for table, text_columns in _EXPORTED_TEXT_COLUMNS.items())

_ACCOUNTS_WITHIN_WIDTHS = r"""(
    SELECT * FROM accounts
    WHERE (length(mnemonic) > 10 OR length(account_name) > 60
           OR regexp_matches(concat(mnemonic, account_name), '[\n\r]')) IS NOT TRUE
)"""

ACCOUNT_LINES = f"""
    SELECT lpad(account_id::VARCHAR, 32, ' ') || rpad(coalesce(mnemonic, ''), 10, ' ')
           || rpad(coalesce(account_name, ''), 60, ' ')
           || lpad(coalesce(credit_limit::VARCHAR, ''), 32, ' ')
           || rpad(coalesce(strftime(created_ts, '%Y/%m/%d %H:%M:%S'), ''), 28, ' ') AS record_text
    FROM {_ACCOUNTS_WITHIN_WIDTHS}
"""

ROUND_TRIPPED_ACCOUNTS = f"""
    SELECT account_id, nullif(rtrim(mnemonic, ' '), '') AS mnemonic,
           nullif(rtrim(account_name, ' '), '') AS account_name, credit_limit,
           date_trunc('second', created_ts) AS created_ts
    FROM {_ACCOUNTS_WITHIN_WIDTHS}
"""

NUMBERED_FAIL_LINES = """
    SELECT row_number() OVER (ORDER BY report_date, fail_id, amount NULLS LAST) AS row_no,
           concat(row_no, ',', fail_id, ',', strftime(report_date, '%Y/%m/%d'), ',', amount)
               AS record_text
    FROM fail_history
"""

TRADES_IN_ACCOUNT_ORDER = """
    SELECT row_number() OVER (ORDER BY account_id NULLS LAST, business_date DESC, trade_id)
               AS record_no,
           account_id, business_date, trade_id
    FROM trades
"""

ALL_FAILS = "SELECT * FROM fail_history"

REPLICA_FROM_EXPORT = f"""
    SELECT trade_id, business_date, nullif(source_code, '') AS source_code,
           nullif(category, '') AS category, NULL::VARCHAR AS event_type, account_id,
           nullif(currency, '') AS currency, NULL::VARCHAR AS item_count, amount, created_ts,
           NULL::VARCHAR AS load_tag
    FROM (SELECT * FROM trades WHERE {_build_no_delimiter_predicate("`^|", _TRADE_TEXT_COLUMNS)})
"""

_FREE_TEXT_COLUMNS = {
    "trades": "note",
    "fail_history": "remark",
    "accounts": "account_name",
}

TERMINATOR_HITS = "UNION ALL".join(
    f"""
    SELECT '{table}.{column}' AS text_column, {terminator} AS terminator,
           count(*) AS hit_rows, count(*) = 0 AS is_safe
    FROM {table} WHERE contains({column}, {terminator})
    """
    for table, column in _FREE_TEXT_COLUMNS.items()
    for terminator in ["'|'", "'||'", "'^'", "'#|'", "'`^|'", "'~' || chr(10)"]
)

ACCOUNT_DATES_AS_TEXT = f"""
    SELECT account_id, upper(strftime(opened_on, '%d-%b-%y')) AS short_date,
           {_format_date_sql("opened_on")} AS long_date,
           strftime(opened_on, '%Y/%m/%d') AS slash_date,
           strftime(opened_on, '%Y%m%d') AS compact_date,
           upper(strftime(created_ts, '%d-%b-%y %I.%M.%S.%f %p')) AS short_ts,
           {_format_timestamp_sql("created_ts")} AS long_ts,
           strftime(created_ts, '%Y/%m/%d %H:%M:%S') AS slash_ts,
           strftime(created_ts, '%Y/%m/%d %I.%M.%S %p') AS clock_ts,
           make_date(1950 + (year(opened_on) + 50) % 100, month(opened_on), day(opened_on))
               AS reread_date
    FROM accounts
"""


def _quote_identifier_sql(name: str) -> str:
    return f"""'"' || replace({name}, '"', '""') || '"'"""


DDL_SCRIPT = f"""
    WITH lines AS (
        SELECT *, concat(
            CASE WHEN lag(column_name) OVER in_table IS NULL THEN
                'CREATE TABLE ' || {_quote_identifier_sql("owner_name")} || '.' || {_quote_identifier_sql("table_name")}
                || ' (' END,
            '  ', {_quote_identifier_sql("column_name")}, ' ', data_type,
            CASE WHEN data_type IN ('VARCHAR2', 'NVARCHAR2', 'CHAR', 'NCHAR', 'RAW')
                 THEN '(' || data_length || ')' END,
            CASE WHEN lead(column_name) OVER in_table IS NULL THEN ' );' ELSE ',' END
        ) AS line
        FROM column_catalog WHERE db_name = 'PROD'
        WINDOW in_table AS (PARTITION BY owner_name, table_name ORDER BY column_no, column_name)
    )
    SELECT row_number() OVER (ORDER BY owner_name, table_name, column_no, column_name, n)
           AS line_no, piece AS line
    FROM lines, unnest(string_split(line, chr(10))) WITH ORDINALITY AS pieces(piece, n)
"""
