import pytest

import tableferry as ferry
from tableferry.errors import OptionError
from tests.helpers import create_df, ids

REFERENCES = [
    ferry.Reference(
        "people", ["unit"], "units", ["name"], parent="parent", within=["version"]
    ),
    ferry.Reference("orders", ["buyer"], "people", ["id"]),
    ferry.Reference("orders", ["seller"], "people", ["id"]),
]


def test_copy_related_follows_foreign_keys_and_ancestors_with_cycles(spark, table):
    ancestor_chain = [(100 + n, 1, f"n{n}", f"n{n + 1}") for n in range(40)]
    expected_units = [
        (1, 1, "a", "b"),
        (2, 1, "a", "n0"),
        (3, 1, "b", "a"),
        (4, None, "a", "gone"),
        *ancestor_chain,
    ]
    orders = [(1, 7, 8), (1, 7, 7), (2, None, 0), (3, 9, 9)]
    table_data = {
        "orders": ("id INT, buyer INT, seller INT", orders),
        "people": (
            "id INT, unit STRING",
            [(7, "a"), (7, "a"), (8, None), (9, "c"), (None, "c")],
        ),
        "units": (
            "id INT, version INT, name STRING, parent STRING",
            [
                *expected_units,
                (5, None, "b", None),
                (6, 1, "c", "a"),
                (7, 1, None, "c"),
            ],
        ),
    }
    sources = {
        name: ferry.View(create_df(spark, *schema_and_rows))
        for name, schema_and_rows in table_data.items()
    }
    tables = {
        name: (source, table(name).create(source.schema))
        for name, source in sources.items()
    }
    reports = ferry.copy_related(tables, "orders", "id < 3", REFERENCES)
    expected_ids = [[1, 1, 2], [7, 7, 8], [row[0] for row in expected_units]]
    assert [ids(target) for _, target in tables.values()] == expected_ids
    assert [report.rows_written for report in reports.values()] == [3, 3, 44]

    circular_references = [*REFERENCES, ferry.Reference("units", ["id"], "orders")]
    with pytest.raises(OptionError):
        ferry.copy_related(tables, "orders", "id < 3", circular_references)
