import csv
import gzip
import io
import json
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry import errors
from tests.helpers import to_multiset, create_df

ALL_TYPES_SCHEMA = """
    id BIGINT, amount DECIMAL(19,2), tiny DECIMAL(12,10), ratio DOUBLE, flag BOOLEAN, day DATE,
    at TIMESTAMP_NTZ, instant TIMESTAMP, file_name VARCHAR(8)
"""
EXTREME_VALUES = (
    -(2**63),
    Decimal("-0.50"),
    Decimal("1E-10"),
    1e-7,
    True,
    date(1948, 2, 29),
    datetime(2024, 3, 10, 2, 30, 0, 120),
    datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
    " é😀",
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


def joined(folder: str) -> bytes:
    """Return the header file's bytes concatenated with the part files in filename order."""
    paths = [*Path(folder).glob("_header*"), *sorted(Path(folder).glob("part-*"))]
    return b"".join(path.read_bytes() for path in paths)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_delimited_export_writes_expected_bytes(spark, folder):
    rows = [
        (1, Decimal("-0.50"), date(2024, 12, 5), "two\nlines"),
        (None, None, None, None),
    ]
    df = create_df(spark, "id INT, amount DECIMAL(9,2), day DATE, note STRING", rows)
    ferry.export_rows(df, folder, ferry.Delimited(separator="#|"))
    assert joined(folder).decode() == (
        "ID#|AMOUNT#|DAY#|NOTE\n1#|-0.50#|05-DEC-2024 12.00.00 AM#|two\nlines~\n#|#|#|~\n"
    )


@pytest.mark.parametrize(
    "record_format",
    [
        ferry.Delimited(),
        ferry.Quoted(),
        ferry.FixedWidth(timestamp_masks=["YYYYMMDDHH24MISSFF"]),
    ],
    ids=lambda record_format: record_format.kind,
)
def test_scalar_types_round_trip_via_manifest(spark, folder, configure, record_format):
    configure(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": False,
        }
    )
    df = create_df(
        spark,
        ALL_TYPES_SCHEMA,
        [EXTREME_VALUES, EXTREME_VALUES, (None,) * len(EXTREME_VALUES)],
    )
    ferry.export_rows(df, folder, record_format)
    export = ferry.Export(spark, folder)
    assert export.read().schema == df.schema
    assert to_multiset(export.read()) == to_multiset(df)


@pytest.mark.parametrize(
    "separator, terminator",
    [("|", "~\n"), ("#|", "~\n"), ("||", "\n"), ("~", "~\n"), (".", "|~")],
)
def test_rows_round_trip_or_are_quarantined_unchanged(
    spark, folder, separator, terminator
):
    texts = generate_all_strings("".join(set(separator + terminator + "a\r")), 2)[1:]
    numbers = {"a": Decimal("1.5")}
    rows = [
        (left, numbers.get(left), left, right) for left, right in product(texts, texts)
    ]
    df = create_df(spark, "a STRING, n DECIMAL(3,1), b STRING, c STRING", rows)
    record_format = ferry.Delimited(separator=separator, terminator=terminator)
    export = ferry.export_rows(df, folder, record_format)
    exported = to_multiset(export.read())
    quarantined = to_multiset(export.set_aside())
    assert exported and quarantined and exported + quarantined == to_multiset(df)
    counts = export.manifest.record_count, export.manifest.set_aside_count
    assert counts == (exported.total(), quarantined.total())


def test_quoted_export_is_lossless_standard_csv(spark, folder):
    texts = [
        *generate_all_strings('a", \\\n\r', 3),
        "NULL",
        "\\N",
        "\t",
        "\0x\0",
        "#",
        "﻿",
        "x" * 50_000,
    ]
    df = create_df(
        spark, "a STRING, b STRING", [*zip(texts, texts), ("", None), (None, None)]
    )
    export = ferry.export_rows(df, folder, ferry.Quoted())
    assert to_multiset(export.read()) == to_multiset(df)
    header, *records = csv.reader(io.StringIO(joined(folder).decode(), newline=""))
    assert header == ["A", "B"]
    assert Counter(map(tuple, records)) == Counter(
        [*zip(texts, texts), ("", ""), ("", "")]
    )


def test_fixed_width_never_truncates_values(spark, folder):
    rows = [(7, "😀 "), (None, None), (1, "long"), (2, "a\rb"), (12345, "a")]
    record_format = ferry.FixedWidth(positions={"id": (6, 9), "name": (1, 3)})
    export = ferry.export_rows(
        create_df(spark, "id INT, name STRING", rows), folder, record_format
    )
    assert joined(folder).decode() == "NAM  ID  \n😀       7\n         \n"
    assert to_multiset(export.set_aside()) == Counter(rows[2:])


def test_derived_positions_are_stored_in_manifest(spark, folder):
    df = create_df(spark, "id INT, name VARCHAR(5), at TIMESTAMP_NTZ", [])
    ferry.export_rows(df, folder, ferry.FixedWidth())
    stored_format = json.loads(Path(folder, "_manifest.json").read_text())[
        "record_format"
    ]
    assert stored_format["positions"] == {
        "id": [1, 32],
        "name": [33, 37],
        "at": [38, 65],
    }


def test_gzip_export_matches_uncompressed_export(spark, tmp_path):
    df = spark.range(0, 1000, 1, 3)
    ferry.export_rows(df, f"{tmp_path}/plain")
    gzip_export = ferry.export_rows(df, f"{tmp_path}/packed", compression="gzip")
    assert gzip.decompress(joined(gzip_export.folder)) == joined(f"{tmp_path}/plain")
    assert gzip_export.header() == "ID"


def test_header_can_be_omitted(spark, folder):
    assert ferry.export_rows(spark.range(1), folder, header=False).header() is None
    assert joined(folder) == b"0~\n"


def test_append_preserves_existing_files_and_single_header(spark, folder):
    ferry.export_rows(spark.range(0, 2, 1, 1), folder, append=True)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(folder).glob("[p_][ah]*")
    }
    export = ferry.export_rows(spark.range(1, 3), folder, append=True)
    assert {path: path.stat().st_mtime_ns for path in mtimes_before} == mtimes_before
    assert sorted(joined(folder).split()) == [b"0~", b"1~", b"1~", b"2~", b"ID"]
    assert export.manifest.record_count == 4


def test_export_rejects_overwrite_and_incompatible_append(spark, folder):
    ferry.export_rows(spark.range(1), folder)
    with pytest.raises(errors.TargetExistsError):
        ferry.export_rows(spark.range(1), folder)
    with pytest.raises(errors.SchemaMismatchError):
        ferry.export_rows(spark.range(1).toDF("other"), folder, append=True)
    with pytest.raises(errors.SchemaMismatchError):
        ferry.export_rows(
            spark.range(1), folder, ferry.Delimited(separator=";"), append=True
        )
    assert joined(folder) == b"ID\n0~\n"


def test_nested_columns_are_rejected(spark, folder):
    with pytest.raises(errors.SchemaMismatchError):
        ferry.export_rows(spark.sql("SELECT array(1) AS a"), folder)


def test_sort_order_is_preserved_across_part_files(
    spark, folder, like_a_cluster, configure
):
    df = spark.range(0, 3000, 1, 5).select((F.col("id") * 7919 % 1000).alias("v"))
    export = ferry.export_rows(df, folder, order_by=[F.desc("v")], header=False)
    expected = sorted([*range(1000)] * 3, reverse=True)
    assert len(list(Path(folder).glob("part-*"))) > 1
    assert joined(folder).decode() == "".join(f"{value}~\n" for value in expected)
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    assert sorted(export.numbered_rows().collect()) == list(
        enumerate(expected, start=1)
    )


def test_numbered_export_follows_sort_order(spark, folder, like_a_cluster):
    ferry.export_numbered(spark.range(0, 500, 1, 3), [F.desc("id")], folder)
    records = "".join(f"{n}|{500 - n}~\n" for n in range(1, 501))
    assert joined(folder).decode() == f"##|ID\n{records}"


def test_split_by_writes_named_outputs_with_header_and_row_numbers(
    spark, folder, like_a_cluster
):
    names = ["a/b", "50% + x=y", "é未", "", "007"]
    df = create_df(spark, "place STRING, v INT", list(product(names, range(40))))
    export = ferry.export_numbered(df, [F.desc("v")], folder, split_by="place")
    assert to_multiset(export.read_outputs()) == Counter(
        (n, 40 - v, v) for n in names for v in range(40)
    )
    expected = "##|V\n" + "".join(f"{n}|{40 - n}~\n" for n in range(1, 41))
    assert [joined(output).decode() for output in Path(folder).glob("place=*")] == [
        expected
    ] * 5


def test_cap_limits_rows_per_partition(spark, folder):
    df = spark.range(30).withColumn("part", F.col("id") % 3)
    source = ferry.View(df, partitioning=ferry.Partitioning("value", "part"))
    with pytest.raises(errors.PartitionNotFoundError):
        ferry.export_table(source, folder, partition="9")
    options = {
        "names": ["id"],
        "partition": "[01]",
        "cap": 1,
        "order_by": [F.desc("id")],
    }
    export = ferry.export_table(source, folder, **options)
    assert sorted(export.records().collect()) == [("0", "27"), ("1", "28")]


def test_verify_detects_unexpected_part_file(spark, folder):
    export = ferry.export_rows(spark.range(0, 10, 1, 1), folder)
    export.verify()
    Path(folder, "part-extra").write_text("11~\n")
    with pytest.raises(errors.RowCountMismatchError):
        export.verify()
