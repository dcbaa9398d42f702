"""Synthetic edge-case rows for the warehouse tables. Many are intentionally malformed.

Each row specifies only the columns that override its table's base row.
"""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MAX_AMOUNT = Decimal("99999999999999999.99")
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 1)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "a~",
    "a~\nb",
    "~\r\n",
    "#",
    "|",
    "a`^",
    "`^|",
    '"',
    "\\",
    "😀" * 10,
    "\t",
]
SOURCE_CODES = ["", "orbit", "ORBIT ", "O'RBIT", "FXQI", "FXQ/é%=I", "LUMEN\n", "_X"]

BASE_TRADE = {
    "trade_id": 101652,
    "business_date": date(2024, 12, 5),
    "source_code": "ORBIT",
    "category": "Volumes",
    "currency": "GBP",
    "market_key": "ODD",
}
TRADES = [
    *[{"source_code": feed} for feed in SOURCE_CODES],
    *[
        {"source_code": feed, "business_date": date(2024, 10, 15)}
        for feed in SOURCE_CODES
    ],
    *[{"note": text} for text in EDGE_CASE_STRINGS],
    *[{"currency": text, "segment_key": text} for text in EDGE_CASE_STRINGS],
    *[{"trade_id": 120_000, "account_id": 5}] * 5000,
    *[{"amount": Decimal(cents) / 100} for cents in range(-60, 60)],
    {
        "trade_id": -7,
        "amount": -MAX_AMOUNT,
        "item_count": 0,
        "created_ts": DST_GAP_TIMESTAMP,
    },
    {
        "trade_id": 2**62 + 1,
        "usd_amount": MAX_AMOUNT,
        "item_count": -3,
        "segment_key": "deep 59",
    },
    {"business_date": date(1924, 11, 20), "created_ts": datetime(1924, 11, 20, 12)},
    {"business_date": date(2025, 1, 10), "created_ts": datetime(2024, 12, 30)},
    {"business_date": date(2024, 11, 30), "created_ts": datetime(2024, 12, 1)},
]

BASE_FAIL = {
    "fail_id": 1,
    "report_date": date(2024, 12, 10),
    "source_code": "ORBIT",
    "account_id": 1,
}
FAILS = [
    *[
        {"remark": text, "ledger_account": text}
        for text in [*EDGE_CASE_STRINGS, "😀" * 300, " " * 301]
    ],
    *[{"source_code": feed} for feed in SOURCE_CODES],
    *[{"amount": Decimal(amount)} for amount in ("9999999.99", "-10000000", "0")],
    {"updated_ts": DST_GAP_TIMESTAMP, "report_date": date(1999, 12, 20)},
]

ACCOUNTS = [
    *[
        {"account_name": text, "mnemonic": text, "customer_code": text}
        for text in EDGE_CASE_STRINGS
    ],
    {
        "account_name": "😀" * 60,
        "credit_limit": -MAX_AMOUNT,
        "opened_on": date(1900, 2, 28),
    },
    {
        "account_name": " x" * 30 + " ",
        "credit_limit": MAX_AMOUNT,
        "created_ts": DST_GAP_TIMESTAMP,
    },
    {"account_name": "é" * 40_000},
    {
        "created_ts": datetime(1969, 12, 31, 23, 59, 59, 999_999),
        "opened_on": date(2050, 1, 1),
    },
]

SEGMENTS = [
    *[
        {"child": f"deep {n}", "parent": f"deep {n - 1}" if n else "DIV_A"}
        for n in range(60)
    ],
    *[{"child": text, "parent": "DIV_A"} for text in [*EDGE_CASE_STRINGS, "～", "é"]],
    {"child": "under a pipe", "parent": "|"},
    {"child": "TOTAL", "parent": "deep 7"},
    {"child": "only child", "parent": "TOTAL", "version_no": 0},
    {"child": "rootless", "parent": "rootless", "version_no": -1},
]

SECURITY_RECORDS = [
    *[
        "SECURITY_ID#|no newline",
        "SECURITY_ID#|X\n",
        "SECURITY_ID#|X\nSECURITY_ID#|Y\n1",
        "1~\n2",
    ],
    *[
        "1\n",
        "-1",
        "+1",
        " 1",
        "١",
        "0" * 18,
        "1" * 19,
        "1#|\t#|#|",
        "1#|" + " " * 301,
        "1#|x~",
    ],
    *["\ufeff1", "\ufeff2"],
    *[
        f"1#|x#|{day}"
        for day in ("29-feb-00", "29-FEB-1900", "1-JAN-24", "01-JAN-24 ", " ")
    ],
    *[
        f"1#|x#|#|{amount}"
        for amount in ("-0", "1.", ".5", "1.005", "1e3", "5\n", str(MAX_AMOUNT))
    ],
]
DEAL_RECORDS = [
    *[
        "",
        "|||||",
        "1|||||",
        "1||||||",
        "1|| |\r||",
        "1|||||\r",
        '1||"a|b"||',
        "1|||||\n2|||||",
    ],
    *[
        f"1|||||2024/03/10 {time_str}"
        for time_str in ("02:30:00", "24:00:00", "23:59:60", "1:00:00")
    ],
]
TEAM_RECORDS = [
    *[
        "10-mar-24 02.30.00.000001 am",
        "29-FEB-49 12.00.00.000000 AM",
        " " * 219 + "ignored",
    ],
    *[
        "31-DEC-50 12.00.00.000000 AM",
        "01-JAN-24 00.00.00.000000 AM",
        " " * 40 + "😀" * 200,
    ],
    *[
        " " * 28 + count
        for count in ("000000007", "1234567890", "-1", "\t1", " " * 12 + "\r")
    ],
]
LANDING_RECORDS = [
    {"file_layout": layout, "file_name": name, "record_text": record}
    for layout, records in {
        "delimited": SECURITY_RECORDS,
        "piped": DEAL_RECORDS,
        "fixed": TEAM_RECORDS,
    }.items()
    for name in ("_odd/é 100%+.gz", "007", "")
    for record in records
] + [{"file_layout": "delimited", "file_name": "marked", "record_text": "\ufeff3"}] * 2

BASE_INVENTORY_ROW = {
    "db_name": "PROD",
    "owner_name": "ODD",
    "table_name": 'a"b',
    "data_type": "VARCHAR2",
}
INVENTORY_ROWS = [
    {
        "db_name": db_name,
        "column_name": name,
        "column_no": index // 2 + 1,
        "data_length": length,
    }
    for db_name, length in (("PROD", 0), ("TEST", 2**31 - 1))
    for index, name in enumerate(reversed(EDGE_CASE_STRINGS))
]

# Table name -> (base row, edge-case overrides, column that must stay unique).
EDGE_CASES_BY_TABLE = {
    "trades": (BASE_TRADE, TRADES, None),
    "trades_replica": (BASE_TRADE, TRADES[::3], None),
    "trade_details": (BASE_TRADE, TRADES[:20], None),
    "fail_history": (BASE_FAIL, FAILS, None),
    "accounts": ({}, ACCOUNTS, "account_id"),
    "markets": (
        {"market_key": "ODD"},
        [{"country": text} for text in [*EDGE_CASE_STRINGS, "a/b"]],
        None,
    ),
    "segments": ({"version_no": 3}, SEGMENTS, "row_id"),
    "landing_records": (
        {"arrived_ts": DST_GAP_TIMESTAMP},
        LANDING_RECORDS,
        "record_id",
    ),
    "column_catalog": (BASE_INVENTORY_ROW, INVENTORY_ROWS, None),
}
UNCHANGED_TABLES = ["assets", "entity_xref", "entities"]


def write_with_edge_case_rows(data_dir: Path, output_dir: Path) -> None:
    """Copy the warehouse tables to `output_dir`, appending the edge-case rows."""
    for name in [*EDGE_CASES_BY_TABLE, *UNCHANGED_TABLES]:
        table = pq.read_table(data_dir / f"{name}.parquet")
        base_row, edge_cases, unique_column = EDGE_CASES_BY_TABLE.get(
            name, ({}, [], None)
        )
        rows = [
            {**base_row, **row, unique_column: 10**9 + index}
            for index, row in enumerate(edge_cases)
        ]
        edge_case_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
