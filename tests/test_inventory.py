import pytest

from tableferry.operators import inventory
from tests.helpers import create_df

COLUMNS = """
    db_name STRING, table_name STRING, column_name STRING, data_type STRING, data_length INT,
    owner_name STRING
"""


@pytest.fixture
def catalog(spark):
    rows = [
        ("PROD", "straße", "a", "DATE", 7),
        ("TEST", "straße", "a", "DATE", 7),
        ("PROD", "straße", "B", "LONG", 0),
        ("TEST", "straße", "B", "LONG", 0),
        ("PROD", "straße", "C", "NUMBER", 22),
        ("TEST", "straße", "C", "CLOB", 22),
        ("PROD", "renamed", "A", "CHAR", 1),
        ("TEST", "renamed", "a", "CHAR", 1),
        ("PROD", "wide", "A", "VARCHAR2", 32768),
        ("TEST", "wide", "A", "VARCHAR2", 32768),
        ("PROD", "alone", "A", "CHAR", 1),
        ("OTHER", "alone", "A", "CHAR", 1),
        ("TEST", "leftover", "A", "CHAR", 1),
    ]
    return create_df(spark, COLUMNS, [(*row, "o") for row in rows])


def test_schema_drift_matches_column_names_exactly(catalog):
    comparison = inventory.compare_columns(catalog, "PROD", "TEST").collect()
    drift = {(row.table_name, row.column_name): row.drift for row in comparison}
    assert (drift["renamed", "A"], drift["renamed", "a"]) == (
        "source_only",
        "target_only",
    )
    assert (drift["straße", "a"], drift["straße", "C"]) == ("same", "changed")
    assert drift["alone", "A"] == "source_only"


def test_copy_plan_reports_first_failed_check_per_source_table(catalog):
    assert sorted(
        row[2:] for row in inventory.plan_copies(catalog, "PROD", "TEST").collect()
    ) == [
        ("O.ALONE", 1, 0, 0, 0, None, "no_target"),
        ("O.RENAMED", 1, 0, 0, 0, None, "no_shared_column"),
        ("O.STRASSE", 3, 3, 2, 2, 29, "ok"),
        ("O.WIDE", 1, 1, 1, 1, 32768, "too_wide"),
    ]


def test_fixed_width_fields_are_contiguous_in_code_point_order(catalog):
    layout_df = inventory.build_fixed_width_layout(catalog, "PROD").where(
        "table_name = 'straße'"
    )
    expected = [("B", 0, 1, 0), ("C", 32, 1, 32), ("a", 7, 33, 39)]
    assert sorted(row[2:] for row in layout_df.collect()) == expected
