"""DuckDB reference queries for the expected results of the file load jobs."""

_AMOUNT_PATTERN = r"'-?[0-9]{1,17}(\.[0-9]{1,2})?'"
_TIMESTAMP_PATTERN = r"'\d\d-[A-Z]{3}-\d\d (0[1-9]|1[0-2])(\.\d\d){2}\.\d{6} [AP]M'"
_ID_PATTERN = "'[0-9]{1,18}'"


def _expand_year_sql(date_expr: str) -> str:
    """Build SQL that expands the two-digit year in a string starting with a date like 05-DEC-24."""
    century = f"CASE WHEN {date_expr}[8:9] < '50' THEN '20' ELSE '19' END"
    return f"{date_expr}[:7] || {century} || {date_expr}[8:]"


def _build_records_sql(layout: str, terminator: str) -> str:
    """Build a subquery for a layout's records, splitting on terminators embedded in stored text."""
    return f"""(
        SELECT file_name, unnest(string_split(record_text, {terminator})) AS line
        FROM landing_records WHERE file_layout = '{layout}'
    )"""


_PARSED_SECURITIES = rf"""(
    WITH split AS (
        SELECT file_name, regexp_replace(line, '^SECURITY_ID#\|[^\n]*\n', '') AS record_text,
               string_split(record_text, '#|') AS f
        FROM {_build_records_sql("delimited", "'~' || chr(10)")}
    ), typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(f[1], {_ID_PATTERN}) THEN f[1]::BIGINT END AS security_id,
               CASE WHEN trim(f[2], ' ') <> '' THEN f[2] END AS description,
               try_strptime(
                   CASE WHEN regexp_full_match(f[3], '\d\d-[A-Za-z]{{3}}-\d{{4}}') THEN f[3]
                        WHEN regexp_full_match(f[3], '\d\d-[A-Za-z]{{3}}-\d\d')
                        THEN {_expand_year_sql("f[3]")} END,
                   '%d-%b-%Y')::DATE AS maturity_date,
               CASE WHEN regexp_full_match(f[4], {_AMOUNT_PATTERN})
                    THEN f[4]::DECIMAL(19,2) END AS face_amount
        FROM split
    )
    SELECT *, CASE WHEN security_id IS NULL THEN 'security_id'
                   WHEN length(description) > 300 THEN 'description'
                   WHEN f[3] <> '' AND maturity_date IS NULL THEN 'maturity_date'
                   WHEN f[4] <> '' AND face_amount IS NULL THEN 'face_amount' END AS bad_field
    FROM typed
)"""

GOOD_SECURITIES = f"""
    SELECT file_name, security_id, description, maturity_date, face_amount
    FROM {_PARSED_SECURITIES} WHERE bad_field IS NULL
"""

BAD_SECURITIES = f"""
    SELECT file_name, record_text, bad_field FROM {_PARSED_SECURITIES} WHERE bad_field IS NOT NULL
"""

SECURITIES_WITH_ISO_DATES = rf"""
    {GOOD_SECURITIES}
    UNION ALL
    SELECT file_name, security_id, description, TRY_CAST(f[3] AS DATE) AS iso_date, face_amount
    FROM {_PARSED_SECURITIES}
    WHERE bad_field = 'maturity_date' AND regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d')
      AND iso_date IS NOT NULL AND (face_amount IS NOT NULL OR coalesce(f[4], '') = '')
"""

SECURITY_FILE_OUTCOMES = f"""
    SELECT file_name, count(*) - count(bad_field) AS good_records, count(bad_field) AS bad_records,
           CASE WHEN bad_records <= 10 THEN 'loaded' ELSE 'refused' END AS outcome,
           CASE WHEN bad_records <= 10 THEN good_records ELSE 0 END AS rows_loaded
    FROM {_PARSED_SECURITIES} GROUP BY file_name
"""

VALIDATED_DEALS = rf"""(
    WITH split AS (
        SELECT file_name, string_split(line, '|') AS f FROM {_build_records_sql("piped", "chr(10)")}
    ), typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(f[1], {_ID_PATTERN}) THEN f[1]::BIGINT END AS deal_id,
               CASE WHEN regexp_full_match(f[2], '\d{{4}}/\d\d/\d\d')
                    THEN try_strptime(f[2], '%Y/%m/%d')::DATE END AS trade_date,
               nullif(f[3], '') AS buy_currency, nullif(f[4], '') AS sell_currency,
               CASE WHEN regexp_full_match(f[5], {_AMOUNT_PATTERN})
                    THEN f[5]::DECIMAL(19,2) END AS buy_amount,
               CASE WHEN regexp_full_match(f[6], '\d{{4}}/\d\d/\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(f[6], '%Y/%m/%d %H:%M:%S') END AS booked_ts
        FROM split
    )
    SELECT *, len(f) = 6 AND deal_id IS NOT NULL AND (f[2] = '' OR trade_date IS NOT NULL)
              AND (f[5] = '' OR buy_amount IS NOT NULL) AND (f[6] = '' OR booked_ts IS NOT NULL)
              AS is_good
    FROM typed
)"""

GOOD_DEALS = f"""
    SELECT deal_id, trade_date, buy_currency, sell_currency, buy_amount, booked_ts
    FROM {VALIDATED_DEALS} WHERE is_good
"""

GOOD_TEAMS = rf"""
    WITH cut AS (
        SELECT trim(line[1:28], ' ') AS created, trim(line[29:40], ' ') AS head_count,
               trim(line[41:219], ' ') AS team
        FROM {_build_records_sql("fixed", "chr(10)")}
    )
    SELECT CASE WHEN regexp_full_match(created, {_TIMESTAMP_PATTERN}, 'i')
                THEN try_strptime({_expand_year_sql("created")}, '%d-%b-%Y %I.%M.%S.%f %p')
           END AS created_ts,
           CASE WHEN regexp_full_match(head_count, '\d{{1,9}}') THEN head_count::INT END AS reports,
           nullif(team, '') AS team_name
    FROM cut
    WHERE (created = '' OR created_ts IS NOT NULL) AND (head_count = '' OR reports IS NOT NULL)
      AND created || head_count || team <> ''
"""

STAGED_LINES = f"""
    WITH lines AS (
        SELECT file_name, file_layout, line
        FROM landing_records,
             unnest(string_split(record_text, chr(10))) WITH ORDINALITY AS _(line, n)
        WHERE file_layout IN ('piped', 'fixed')
        QUALIFY row_number() OVER (PARTITION BY file_name, file_layout ORDER BY record_id, n) > 1
    ), split AS (
        SELECT *, CASE WHEN file_layout = 'piped' THEN string_split(line, '|') ELSE
            [trim(line[1:28], ' '), trim(line[29:40], ' '), trim(line[41:219], ' '), '', '', '']
        END AS f
        FROM lines
    )
    SELECT file_name, file_layout,
           {", ".join(f"nullif(f[{n}], '') AS field_{n}" for n in range(1, 7))}
    FROM split WHERE len(f) = 6 AND array_to_string(f, '') <> ''
"""
