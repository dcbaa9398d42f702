"""Test reports on datasets small enough to verify by hand."""

from datetime import date

import tableferry as ferry
from tableferry.operators.inventory import TABLE, generate_ddl_lines
from tableferry.operators.profile import count_terminator_collisions, profile_texts
from tableferry.warehouse.query_copies import SETTLEMENT_VOLUMES
from tests.helpers import to_multiset, create_df


def test_ddl_script_includes_column_names_with_special_characters(spark, tmp_path):
    column_metadata = [
        ("PROD", "O", "T", 'c"\nd', 2, "DATE", 7),
        ("PROD", "O", "T", "a\tb", 1, "VARCHAR2", 5),
        ("PROD", "O", "U", "only", 1, "NUMBER", 22),
        ("TEST", "O", "T", "other", 1, "DATE", 7),
    ]
    name_fields = (
        "db_name STRING, owner_name STRING, table_name STRING, column_name STRING"
    )
    inventory_df = create_df(
        spark,
        f"{name_fields}, column_no INT, data_type STRING, data_length INT",
        column_metadata,
    )
    ddl_df = generate_ddl_lines(inventory_df, "PROD")
    exported_df = ferry.export_lines(
        ddl_df, "line", [*TABLE, "column_no"], str(tmp_path)
    )
    assert sorted(exported_df.collect()) == [
        (1, 'CREATE TABLE "O"."T" (  "a\tb" VARCHAR2(5),'),
        (2, '  "c""'),
        (3, 'd" DATE );'),
        (4, 'CREATE TABLE "O"."U" (  "only" NUMBER );'),
    ]


def test_profiles_string_columns_and_counts_terminator_collisions(spark):
    rows = [
        (1, "😀😀", "a||b"),
        (2, "abc", "~\n"),
        (3, "", None),
        (4, "a ", "|"),
        (5, None, "~"),
    ]
    df = create_df(spark, "id INT, code VARCHAR(2), note STRING", rows)
    profiles = profile_texts(df).collect()
    assert profiles == [("code", 2, 3, 1, 1, 1, 1), ("note", None, 4, 0, 1, 0, 0)]
    collisions = count_terminator_collisions(df, "note", ["|", "~\n", "#"]).collect()
    assert collisions == [("|", 2, False), ("~\n", 1, False), ("#", 0, True)]


def test_values_are_compared_only_for_keys_unique_on_both_sides(spark):
    source_rows = [
        (1, "a", 1),
        (2, "b", 2),
        (3, None, 3),
        (4, "x", 4),
        (4, "x", 4),
        (5, "only", 5),
    ]
    target_rows = [
        (1, "a", 1),
        (2, None, 2),
        (3, "new", 0),
        (4, "y", 0),
        (6, "only", 6),
    ]
    views = (
        ferry.View(create_df(spark, "id INT, text STRING, n INT", rows))
        for rows in (source_rows, target_rows)
    )
    assert ferry.compare_values(*views, ["id"]).collect() == [
        ("text", 3, 2, 1),
        ("n", 3, 1, 0),
    ]


def test_nulls_exclude_settled_trades_only_in_filters_on_required_tables(spark):
    trade_key = {
        "trade_id": 0,
        "business_date": date(2024, 5, 1),
        "source_code": "ORBIT",
    }
    base_trade = trade_key | {
        "category": "Volumes",
        "event_type": "New",
        "currency": "USD",
        "asset_key": "A",
    }
    base_trade |= {
        "account_id": 1,
        "market_key": "M",
        "entity_key": "E",
        "amount": 1,
        "usd_amount": 1,
    }
    trade_overrides = [
        {},
        {"event_type": None},
        {"asset_key": "B"},
        {},
        {"account_id": 2},
    ]
    trade_overrides += [{"market_key": "N"}, {"entity_key": None, "amount": None}]
    base_detail = trade_key | {
        "trade_type": "BUY",
        "owner_code": "Desk",
        "trade_status": "Done",
    }
    table_data = {
        "trades": [
            base_trade | {"trade_id": n, "item_count": n} | x
            for n, x in enumerate(trade_overrides)
        ],
        "trade_details": [base_detail | {"trade_id": n} for n in (0, 1, 2, 4, 5, 6)]
        + [base_detail | {"trade_id": 3, "owner_code": None}],
        "assets": [
            {"asset_key": key, "level_0": asset_class, "level_1": "", "level_2": ""}
            for key, asset_class in (("A", "Equity"), ("B", None))
        ],
        "accounts": [
            {"account_id": 1, "mnemonic": "ACME"},
            {"account_id": 2, "mnemonic": None},
        ],
        "markets": [
            {"market_key": key, "country": "Peru", "agent": agent}
            for key, agent in (("M", "Bank"), ("N", None))
        ],
        "entity_xref": [
            {"entity_key": "E", "entity_id": 9},
            {"entity_key": None, "entity_id": 9},
        ],
        "entities": [{"entity_id": 9, "entity_name": "Nine"}],
    }
    for name, rows in table_data.items():
        spark.createDataFrame(rows).createOrReplaceTempView(f"small_{name}")
    report_df = spark.sql(
        SETTLEMENT_VOLUMES, {"year": 2024} | {x: f"small_{x}" for x in table_data}
    )
    assert to_multiset(
        report_df.select("item_sum", "mnemonic", "country", "entity_name", "amount_sum")
    ) == {
        (0, "ACME", "Peru", "Nine", 1): 1,
        (4, None, "Peru", "Nine", 1): 1,
        (5, "ACME", None, "Nine", 1): 1,
        (6, "ACME", "Peru", None, None): 1,
    }
