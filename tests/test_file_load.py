import gzip
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

import tableferry as ferry
from tableferry import errors
from tableferry.textfiles.load import read_rejected_records
from tableferry.textfiles.parsing import (
    GOOD,
    parse_records,
    select_typed_rows,
    filter_by_outcome,
)
from tests.helpers import to_multiset, create_df, ids, get_physical_plan

COLUMNS = "id INT NOT NULL, note VARCHAR(300), day DATE"
FILE_FORMAT = ferry.Delimited(
    separator="#|",
    header_prefix="ID#|",
    blank_is_null_above=265,
    date_masks=["DD-MON-RR"],
)

# Synthetic test data; the invalid records are intentionally malformed.
VALID_RECORDS = {
    "ID#|NOTE#|DAY\n1#|plain#|01-JUL-14": (1, "plain", date(2014, 7, 1)),
    "2#|two\r\nlines~#|31-dec-49": (2, "two\r\nlines~", date(2049, 12, 31)),
    "3#| a|b #|01-JAN-50#|extra": (3, " a|b ", date(1950, 1, 1)),
    f"4#|{' ' * 400}#|29-FEB-96": (4, None, date(1996, 2, 29)),
    "5#|short~": (5, "short~", None),
}
INVALID_RECORDS = {
    "x#|bad id#|31-FEB-14": "id",
    "": "id",
    "6\n#|newline in the id": "id",
    "3000000000": "id",
    f"7#|{'é' * 301}": "note",
    "8#|bad day#|31-FEB-14": "day",
}


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def target(table):
    return table("target").create(ferry.declare(COLUMNS))


def write_input_file(path: Path, records, terminator="~\n") -> str:
    path.write_bytes("".join(record + terminator for record in records).encode())
    return str(path)


def test_loads_valid_records_and_preserves_raw_rejects(
    spark, tmp_path, landing, target
):
    path = write_input_file(
        landing / "day 1+2%.dat", [*VALID_RECORDS, *INVALID_RECORDS]
    )
    rejects = ferry.Rejects(f"{tmp_path}/rejects", limit=6)
    report = ferry.load_files(path, FILE_FORMAT, target, rejects=rejects)
    assert (report.rows_written, report.rows_rejected) == (5, 6)
    assert sorted(target.read().collect()) == list(VALID_RECORDS.values())
    rejected_rows = to_multiset(
        read_rejected_records(spark, rejects.folder, FILE_FORMAT)
    )
    assert rejected_rows == {
        ("day 1+2%.dat", *entry): 1 for entry in INVALID_RECORDS.items()
    }


def test_rejects_can_be_reprocessed(table, tmp_path, landing, target):
    rejects, retry_rejects = (
        ferry.Rejects(f"{tmp_path}/{name}") for name in ("first", "second")
    )
    ferry.load_files(
        write_input_file(landing / "a.dat", INVALID_RECORDS),
        FILE_FORMAT,
        target,
        rejects=rejects,
    )
    widened_target = table("roomy").create(
        ferry.declare("id BIGINT NOT NULL, note STRING, origin STRING")
    )
    ferry.load_files(
        rejects.folder,
        FILE_FORMAT,
        widened_target,
        file_column="origin",
        rejects=retry_rejects,
    )
    assert to_multiset(widened_target.read().drop("note")) == {
        (n, "a.dat"): 1 for n in (7, 8, 3_000_000_000)
    }


def test_exceeding_reject_limit_leaves_target_unchanged(tmp_path, landing, target):
    ferry.load_files(write_input_file(tmp_path / "old.dat", ["9"]), FILE_FORMAT, target)
    path = write_input_file(landing / "a.dat", [*VALID_RECORDS, *INVALID_RECORDS])
    rejects = ferry.Rejects(f"{tmp_path}/rejects", limit=5)
    with pytest.raises(errors.RejectLimitExceededError):
        ferry.load_files(path, FILE_FORMAT, target, rejects=rejects, mode="replace")
    with pytest.raises(PySparkException, match="bad id in a.dat"):
        ferry.load_files(path, FILE_FORMAT, target, mode="replace")
    assert ids(target) == [9]


def test_valid_input_produces_no_rejects(spark, tmp_path, landing, target):
    rejects = ferry.Rejects(f"{tmp_path}/rejects", limit=0)
    ferry.load_files(
        write_input_file(landing / "a.dat", VALID_RECORDS),
        FILE_FORMAT,
        target,
        rejects=rejects,
    )
    assert read_rejected_records(spark, rejects.folder, FILE_FORMAT).collect() == []


def test_reject_limit_can_apply_per_file(tmp_path, landing, target):
    write_input_file(landing / "ten.dat", ["1", *["x"] * 10])
    write_input_file(landing / "eleven.dat", ["2", *["x"] * 11])
    (landing / "packed.gz").write_bytes(gzip.compress(b"3~\n3~\n"))
    report_df = ferry.load_each_file(
        str(landing), FILE_FORMAT, target, ferry.Rejects(f"{tmp_path}/rejects")
    )
    assert sorted(report_df.collect()) == [
        ("eleven.dat", 1, 11, "refused", 0, 0),
        ("packed.gz", 2, 0, "loaded", 0, 0),
        ("ten.dat", 1, 10, "loaded", 0, 0),
    ]
    assert ids(target) == [1, 3, 3]


def test_large_file_is_split_on_record_boundaries(landing, target, configure):
    configure({"spark.sql.files.maxPartitionBytes": 997})
    path = write_input_file(landing / "big.dat", [f"{n}#|a\nb~" for n in range(1500)])
    ferry.load_files(path, FILE_FORMAT, target)
    assert len(target.read().inputFiles()) > 10
    assert to_multiset(target.read()) == {(n, "a\nb~", None): 1 for n in range(1500)}


def test_enforces_exact_field_count_and_skips_header(spark, tmp_path, landing, target):
    record_format = ferry.Delimited(
        terminator="\n", exact_fields=True, leading_header=True
    )
    path = write_input_file(
        landing / "a.dat", ["ID|NOTE|DAY", "1|a\rb|", "2|", "3|||", "4||\r"], "\n"
    )
    rejects = ferry.Rejects(f"{tmp_path}/rejects")
    ferry.load_files(path, record_format, target, rejects=rejects)
    assert target.read().collect() == [(1, "a\rb", None)]
    rejected_rows = (
        read_rejected_records(spark, rejects.folder, record_format)
        .drop("file_name")
        .collect()
    )
    assert dict(rejected_rows) == {
        "2|": "field_count",
        "3|||": "field_count",
        "4||\r": "day",
    }


def test_fixed_width_lines_are_loaded_rejected_or_discarded(table, tmp_path, landing):
    record_format = ferry.FixedWidth(
        positions={"name": (1, 3), "n": (4, 6)}, trim_text=True
    )
    lines = ["😀é  12ignored", " b", "c  1 2", "", "      past the end"]
    path = write_input_file(landing / "a.dat", lines, "\n")
    target = table("t").create(ferry.declare("n INT, name STRING"))
    options = {
        "rejects": ferry.Rejects(f"{tmp_path}/rejects"),
        "discards": f"{tmp_path}/discards",
    }
    report = ferry.load_files(path, record_format, target, **options)
    assert to_multiset(target.read()) == {(12, "😀é"): 1, (None, "b"): 1}
    assert (report.rows_rejected, report.rows_discarded) == (1, 2)
    discarded = [path.read_text() for path in Path(options["discards"]).rglob("part-*")]
    assert discarded == ["\n      past the end\n"]


def test_explicit_schema_maps_to_target_columns_by_name(landing, target):
    path = write_input_file(landing / "a.dat", ["unused#|hello#|5"])
    schema = ferry.declare("spare STRING, note STRING, id BIGINT")
    assert ferry.load_files(
        path, FILE_FORMAT, target, schema=schema
    ).columns_left_out == ("spare",)
    assert target.read().collect() == [(5, "hello", None)]


def test_exports_map_to_targets_by_position(spark, table, tmp_path):
    folders = [f"{tmp_path}/{n}" for n in (1, 2)]
    for n, folder in enumerate(folders, start=1):
        ferry.export_rows(create_df(spark, "gone STRING, id INT", [("x", n)]), folder)
    targets = [table(name).create(ferry.declare("id INT")) for name in ("a", "b")]
    ferry.load_exports(folders, targets)
    assert [ids(target) for target in targets] == [[1], [2]]
    with pytest.raises(errors.OptionError):
        ferry.load_exports(folders, targets[:1])


def test_parsing_splits_records_once_without_shuffle(spark, landing):
    parsed_df = parse_records(
        FILE_FORMAT.read(spark.read, str(landing)), ferry.declare(COLUMNS), FILE_FORMAT
    )
    plan = get_physical_plan(select_typed_rows(filter_by_outcome(parsed_df, GOOD)))
    assert plan.count(r"\#\|, -1)") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "record_format, lines",
    [
        (ferry.Delimited(terminator="\n"), ["KIND|N\n", "KIND|1\n"]),
        (ferry.Delimited(terminator="~\n"), ["any title\n", "KIND|1~\n"]),
        (
            ferry.FixedWidth(positions={"kind": (1, 4), "n": (5, 5)}),
            ["KIND1\n", "KIND1\n"],
        ),
        (ferry.Quoted(multiline=False), ['"KIND",N\r\n', '"KIND",1\r\n']),
        (ferry.Quoted(), ['"two\nlines",N\r\n', "KIND,1\n"]),
    ],
)
def test_header_is_skipped_only_at_start_of_each_file(
    table, tmp_path, landing, configure, record_format, lines
):
    configure({"spark.sql.files.maxPartitionBytes": 100})
    header, record = lines
    (landing / "long.dat").write_text(header + record * 50)
    (landing / "short.gz").write_bytes(gzip.compress((header + record).encode()))
    target = table("t").create(ferry.declare("kind STRING, n INT"))
    format_with_header = replace(record_format, leading_header=True)
    rejects = ferry.Rejects(f"{tmp_path}/bad")
    assert sorted(
        ferry.load_each_file(
            str(landing), format_with_header, target, rejects
        ).collect()
    ) == [
        ("long.dat", 50, 0, "loaded", 0, 1),
        ("short.gz", 1, 0, "loaded", 0, 1),
    ]
    assert to_multiset(target.read()) == {("KIND", 1): 51}


def test_malformed_quoted_records_are_rejected_with_raw_text(
    spark, table, tmp_path, landing
):
    # Synthetic test data; the invalid records are intentionally malformed.
    invalid_records = {"1,Smith, John": "field_count", "x,a,b": "field_count"}
    invalid_records |= {'2,"a"b': "quotes", 'x,"\n"': "id"}
    valid_records = [
        '3,"a,""b"""',
        '4,5" disk',
        "5,",
        '6,""',
        f'7,"{"long\n" * 300_000}"',
    ]
    target = table("t").create(ferry.declare("id INT, name STRING"))
    path = write_input_file(landing / "a", [*invalid_records, *valid_records], "\n")
    rejects = ferry.Rejects(f"{tmp_path}/bad")
    ferry.load_files(path, ferry.Quoted(), target, rejects=rejects)
    names = ['a,"b"', '5" disk', None, "", "long\n" * 300_000]
    assert sorted(target.read().collect()) == list(enumerate(names, 3))
    rejected_df = read_rejected_records(spark, rejects.folder, ferry.Quoted())
    assert dict(rejected_df.drop("file_name").collect()) == invalid_records


def test_non_multiline_quoted_file_is_split_across_tasks(
    spark, table, tmp_path, landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    # Synthetic test data; the invalid records are intentionally malformed.
    invalid_records = {
        '7,"never closed': "quotes",
        "8,a,b": "field_count",
        "": "field_count",
    }
    lines = [*invalid_records, *(f'{n},"a,""{n}"""' for n in range(400))]
    (landing / "large.csv").write_text("".join(f"{line}\n" for line in lines))
    target = table("t").create(ferry.declare("id INT, name STRING"))
    record_format = ferry.Quoted(multiline=False)
    rejects = ferry.Rejects(f"{tmp_path}/rejects")
    ferry.load_files(str(landing), record_format, target, rejects=rejects)
    assert sorted(target.read().collect()) == [(n, f'a,"{n}"') for n in range(400)]
    assert len(target.read().inputFiles()) > 4
    rejected_df = read_rejected_records(spark, rejects.folder, record_format)
    assert dict(rejected_df.drop("file_name").collect()) == invalid_records


def test_non_multiline_quoted_export_quarantines_rows_with_newlines(spark, tmp_path):
    valid_rows = [('a,"b"',), ("",), (None,)]
    df = create_df(spark, "text STRING", [*valid_rows, ("two\nlines",)])
    export = ferry.export_rows(df, f"{tmp_path}/out", ferry.Quoted(multiline=False))
    assert to_multiset(export.read()) == dict.fromkeys(valid_rows, 1)
    assert export.manifest.set_aside_count == 1


def test_files_with_same_name_are_validated_independently(tmp_path, landing, target):
    for day, records in {"mon": ["1"], "tue": ["2", "x"], "day=3": ["3"]}.items():
        (landing / day).mkdir()
        write_input_file(landing / day / "d.txt", records)
    rejects = ferry.Rejects(f"{tmp_path}/rejects", limit=0)
    report_df = ferry.load_each_file(f"{landing}/*/d.txt", FILE_FORMAT, target, rejects)
    outcomes = {"mon/d.txt": "loaded", "tue/d.txt": "refused", "day=3/d.txt": "loaded"}
    assert dict(report_df.select("file_name", "outcome").collect()) == outcomes
    assert ids(target) == [1, 3]


def test_bom_is_stripped_only_at_start_of_input_file(spark, tmp_path, landing, target):
    rejects = ferry.Rejects(f"{tmp_path}/rejects")
    bom_records = [f"\ufeff{n}" for n in (1, 2, 3)]
    ferry.load_files(
        write_input_file(landing / "a.dat", bom_records),
        FILE_FORMAT,
        target,
        rejects=rejects,
    )
    rejected_rows = read_rejected_records(spark, rejects.folder, FILE_FORMAT).collect()
    assert (ids(target), sorted(row.record_text for row in rejected_rows)) == (
        [1],
        bom_records[1:],
    )
    df = create_df(spark, "text STRING", [(text,) for text in [*bom_records, "plain"]])
    export = ferry.export_rows(df, f"{tmp_path}/out")
    assert to_multiset(export.read()) + to_multiset(export.set_aside()) == to_multiset(
        df
    )


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_incomplete_export_is_not_loaded(spark, table, tmp_path, mode):
    ferry.export_rows(spark.range(0, 100, 1, 4), f"{tmp_path}/out")
    target = table("t").create_as(spark.range(1))
    # Truncate one part file to simulate an incomplete export.
    next(tmp_path.glob("out/part-*")).write_bytes(b"")
    with pytest.raises(errors.RowCountMismatchError):
        ferry.load_exports([f"{tmp_path}/out"], [target], mode=mode)
    assert ids(target) == [0]
