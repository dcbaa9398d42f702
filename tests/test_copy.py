from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

import tableferry as ferry
from tableferry import errors
from tests.helpers import to_multiset, create_df, ids

COLUMNS = "id INT, flag STRING, part STRING"
PART_PARTITIONING = ferry.Partitioning("value", "part")
OLD = [(1, "x", "A"), (2, "y", "A"), (3, None, "A"), (4, "x", "B"), (5, "x", "C")]
NEW_ROWS = [
    (10, "x", "A"),
    (11, "y", "A"),
    (12, "y", "B"),
    (13, "x", "C"),
    (14, "x", "AB"),
]


@pytest.fixture
def source(spark):
    return ferry.View(create_df(spark, COLUMNS, NEW_ROWS), "source", PART_PARTITIONING)


@pytest.fixture
def target(spark, table):
    return table("target").create_as(create_df(spark, COLUMNS, OLD), PART_PARTITIONING)


@pytest.mark.parametrize(
    "mode, once, twice",
    [
        ("append", [1, 2, 3, 4, 5, 10], [1, 2, 3, 4, 5, 10, 10]),
        ("replace_partitions", [5, 10], [5, 10]),
        ("replace_where", [2, 3, 5, 10], [2, 3, 5, 10]),
    ],
)
def test_write_modes(source, target, mode, once, twice):
    for expected in (once, twice):
        report = ferry.copy_table(
            source, target, partition="[AB]", where="flag = 'x'", mode=mode
        )
        assert ids(target) == expected
        assert (report.rows_written, report.partitions) == (1, ("A", "B"))


def test_replace_overwrites_entire_target_and_rejects_partition_filter(source, target):
    with pytest.raises(errors.OptionError):
        ferry.copy_table(source, target, partition="[AB]", mode="replace")
    assert ids(target) == [1, 2, 3, 4, 5]
    for _ in range(2):
        assert (
            ferry.copy_table(
                source, target, where="id = 10", mode="replace"
            ).rows_written
            == 1
        )
        assert ids(target) == [10]


def test_replace_where_rejects_predicate_on_excluded_column(spark, target):
    narrow_source = ferry.View(
        create_df(spark, "id INT, flag VARCHAR(1), part STRING", NEW_ROWS)
    )
    with pytest.raises(errors.OptionError):
        ferry.copy_table(
            narrow_source, target, where="flag = 'x'", mode="replace_where"
        )
    assert ids(target) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("kind", ["catalog", "files", "database"])
def test_failed_create_can_be_retried(spark, table, tmp_path, source, kind):
    with ferry.embedded_database(spark) as database:
        files = ferry.FileTable(spark, f"{tmp_path}/new")
        target = {
            "catalog": table("new"),
            "files": files,
            "database": database.table("t"),
        }[kind]
        with pytest.raises(PySparkException):
            ferry.load_rows(
                spark.range(3).where("assert_true(id < 2) IS NULL"),
                target,
                mode="create",
            )
        ferry.copy_table(source, target, mode="create")
        assert ids(target) == [10, 11, 12, 13, 14]


@pytest.mark.parametrize("partitioning", [PART_PARTITIONING, None])
@pytest.mark.parametrize("mode", ["append", "replace", "replace_where"])
def test_failed_load_leaves_target_unchanged(
    spark, table, tmp_path, source, partitioning, mode
):
    target = table("target").create_as(create_df(spark, COLUMNS, OLD), partitioning)
    files = set(tmp_path.rglob("*.parquet"))
    failing_id = F.when(F.col("id") == 13, F.raise_error("broken")).otherwise(
        F.col("id")
    )
    failing_source = ferry.View(
        source.read().repartition(3).withColumn("id", failing_id)
    )
    with pytest.raises(PySparkException):
        ferry.copy_table(failing_source, target, where="flag = 'x'", mode=mode)
    assert ids(target) == [1, 2, 3, 4, 5]
    assert {
        path for path in tmp_path.rglob("*.parquet") if "_temporary" not in path.parts
    } == files
    assert spark.catalog.listTables(target.name.split(".")[0], "staging*") == []


@pytest.mark.parametrize(
    "options",
    [
        {"partition": "A", "mode": "replace_partitions"},
        {"partition": "A", "mode": "replace_where", "where": "flag = 'x'"},
        {"mode": "replace_where", "where": "id IN (1, 10)"},
    ],
)
def test_unaffected_partitions_are_not_rewritten(source, target, options):
    def get_unaffected_files():
        return {path for path in target.read().inputFiles() if "part=A/" not in path}

    files_before = get_unaffected_files()
    ferry.copy_table(source, target, **options)
    assert files_before and get_unaffected_files() == files_before
    assert 10 in ids(target) and 1 not in ids(target)


@pytest.mark.parametrize("partitioning", [PART_PARTITIONING, None])
def test_replaced_files_are_listed_but_not_deleted(spark, table, source, partitioning):
    target = table("target").create_as(create_df(spark, COLUMNS, OLD), partitioning)
    superseded = []
    for _ in range(2):
        assert target.superseded_files() == sorted(superseded)
        superseded += target.read().inputFiles()
        ferry.copy_table(source, target, mode="replace")
    assert target.superseded_files() == sorted(superseded)


@pytest.mark.parametrize("partitioning", [PART_PARTITIONING, None])
def test_external_table_location_is_preserved(
    spark, table, tmp_path, source, partitioning
):
    location = f"{tmp_path}/else where"
    target = table("t").create_as(
        create_df(spark, COLUMNS, OLD), partitioning, location
    )
    for mode in ("replace", "replace", "append"):
        ferry.copy_table(source, target, where="id = 10", mode=mode)
    assert ids(target) == [10, 10]
    assert all("/else%20where/" in path for path in target.read().inputFiles())


def test_replace_where_with_no_matching_rows_is_noop(source, target):
    assert (
        ferry.copy_table(
            source, target, where="id < 0", mode="replace_where"
        ).rows_written
        == 0
    )
    assert ids(target) == [1, 2, 3, 4, 5]


def test_replace_with_no_rows_truncates_target(spark, table, source):
    target = table("target").create_as(create_df(spark, COLUMNS, OLD))
    report = ferry.copy_table(
        source, target, where="false", mode="replace", count_target=True
    )
    assert (report.rows_before, report.rows_written, report.rows_after) == (5, 0, 0)


def test_if_empty_checks_for_rows_not_table_existence(table, source, target):
    with pytest.raises(errors.TargetNotEmptyError):
        ferry.copy_table(source, target, mode="if_empty")
    assert ids(target) == [1, 2, 3, 4, 5]
    empty_target = table("empty").create(source.schema)
    assert ferry.copy_table(source, empty_target, mode="if_empty").rows_written == 5


def test_create_fails_if_target_exists(table, source, target):
    with pytest.raises(errors.TargetExistsError):
        ferry.copy_table(source, target, mode="create")
    assert ids(target) == [1, 2, 3, 4, 5]
    ferry.copy_table(source, table("new"), where="false", mode="create")
    assert table("new").schema == source.schema


@pytest.mark.parametrize(
    "options, error",
    [
        ({"partition": "Z"}, errors.PartitionNotFoundError),
        ({"partition": "A", "subpartition": "A_x"}, errors.OptionError),
        ({"subpartition": "A_x"}, errors.OptionError),
        ({"mode": "replace_partitions"}, errors.OptionError),
        ({"mode": "replace_where"}, errors.OptionError),
        ({"mode": "replace_where", "where": "true", "cap": 1}, errors.OptionError),
        ({"to_partition": "A"}, errors.OptionError),
        ({"cap": -1}, errors.OptionError),
        ({"mode": "overwrite"}, ValueError),
    ],
)
def test_invalid_options_are_rejected(source, target, options, error):
    with pytest.raises(error):
        ferry.copy_table(source, target, **options)
    assert ids(target) == [1, 2, 3, 4, 5]


def test_replace_partitions_fails_on_rows_outside_selected_partitions(
    spark, table, source
):
    target = table("t").create_as(
        create_df(spark, COLUMNS, OLD), ferry.Partitioning("value", "flag")
    )
    with pytest.raises(errors.PartitionMismatchError):
        ferry.copy_table(source, target, partition="A", mode="replace_partitions")
    assert ids(target) == [1, 2, 3, 4, 5]


def test_partition_values_support_special_characters(spark, table):
    values = [
        "a/b",
        "50%",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "x=y z+",
        "é未",
        " pad ",
        None,
    ]
    old_df = create_df(spark, COLUMNS, [(1, "old", value) for value in values])
    new_df = create_df(spark, COLUMNS, [(2, "new", value) for value in values])
    target = table("t").create_as(old_df, PART_PARTITIONING)
    ferry.copy_table(ferry.View(new_df), target, where="id > 0", mode="replace_where")
    assert to_multiset(target.read()) == to_multiset(new_df)


def test_sql_partitioned_tables_work_as_source_and_target(spark, table):
    for name, offset in (("source", 10), ("target", 0)):
        spark.sql(f"""
            CREATE TABLE {table(name).name} USING orc PARTITIONED BY (day, feed) AS
            SELECT int(id) + {offset} AS id, DATE '2024-01-01' + int(id DIV 2) AS day,
                   id % 2 AS feed
            FROM range(4)
            """)
    ferry.copy_table(
        table("source"),
        table("target"),
        subpartition="01-02_1",
        mode="replace_partitions",
    )
    assert ids(table("target")) == [0, 1, 2, 13]


def test_nested_and_binary_columns_pass_through(spark, table):
    df = spark.sql("SELECT array(1, 2) AS a, named_struct('x', 1) AS s, X'00FF' AS b")
    ferry.copy_table(ferry.View(df), table("t"), mode="create")
    ferry.copy_table(ferry.View(df), table("t"), mode="replace")
    assert table("t").read().collect() == df.collect()


def test_file_table_supports_append_but_not_replace(spark, tmp_path, source):
    file_table = ferry.FileTable(spark, str(tmp_path / "folder"))
    ferry.copy_table(source, file_table, where="id = 10", mode="create")
    ferry.copy_table(source, file_table, where="id = 11")
    with pytest.raises(errors.OptionError):
        ferry.copy_table(source, file_table, mode="replace")
    assert ids(file_table) == [10, 11]


@pytest.mark.parametrize("workers", [1, 2])
def test_partition_pattern_is_matched_per_table(spark, table, source, workers):
    other_source = ferry.View(
        create_df(spark, COLUMNS, OLD), "other", PART_PARTITIONING
    )
    pairs = [
        (view, table(view.name).create(view.schema)) for view in (source, other_source)
    ]
    reports = ferry.copy_tables(pairs, partition="A.*|B", workers=workers)
    assert [report.partitions for report in reports] == [("A", "AB", "B"), ("A", "B")]
    assert [ids(target) for _, target in pairs] == [[10, 11, 12, 14], [1, 2, 3, 4]]


def test_target_schema_and_table_default_to_source_names(spark, table, target):
    destination = table("twin").create(target.schema)
    ferry.copy_by_name(spark, [target.name], to_table="twin")
    assert ids(destination) == ids(target) == [1, 2, 3, 4, 5]
    with pytest.raises(errors.OptionError):
        ferry.copy_by_name(spark, [target.name])


def test_copy_query_binds_and_requires_all_parameters(spark, table, target):
    sql = "SELECT bigint(id) AS id, :flag AS flag, 0 AS spare FROM IDENTIFIER(:t) WHERE id < 3 ;\n"
    destination = table("copy").create(target.schema)
    parameters = {"t": target.name, "flag": "' OR 1=1 --"}
    report = ferry.copy_query(
        spark, sql, destination.name, parameters=parameters, mode="replace"
    )
    assert report.columns_left_out == ("spare",)
    assert to_multiset(destination.read()) == {
        (1, "' OR 1=1 --", None): 1,
        (2, "' OR 1=1 --", None): 1,
    }
    with pytest.raises(AnalysisException):
        ferry.copy_query(spark, sql, destination, parameters={"t": target.name})
    with pytest.raises(errors.OptionError):
        ferry.copy_query(spark, sql, "", parameters=parameters)


@pytest.mark.parametrize("shards", [1, 3, 20])
def test_shard_count_does_not_affect_result(spark, table, shards):
    keys = [None, None, *[7] * 30, *range(40)]
    source = ferry.View(create_df(spark, "key BIGINT", [(key,) for key in keys]))
    target = table("t").create(source.schema)
    report = ferry.copy_sharded(source, target, "key", shards)
    assert to_multiset(target.read()) == to_multiset(source.read())
    assert (
        sum(shard.row_count for shard in report.shards)
        == report.load.rows_written
        == 72
    )
    assert all(
        left.high < right.low for left, right in zip(report.shards, report.shards[1:])
    )


def test_shard_failure_aborts_entire_copy(spark, table, like_a_cluster):
    df = spark.range(100).withColumn("sound", F.assert_true(F.col("id") != 99).isNull())
    target = table("t").create(df.schema)
    with pytest.raises(PySparkException):
        ferry.copy_sharded(ferry.View(df), target, "id", 5)
    assert target.count() == 0


def test_sharded_copy_can_replace_single_partition(source, target):
    ferry.copy_sharded(
        source, target, "id", 2, partition="A", mode="replace_partitions"
    )
    assert ids(target) == [4, 5, 10, 11]
    with pytest.raises(errors.OptionError):
        ferry.copy_sharded(source, target, "id", 21)


def test_bucket_assignment_depends_only_on_concatenated_key(spark, table):
    keys = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("abc", ""),
        (None, None),
        ("", ""),
    ]
    source = ferry.View(create_df(spark, "a STRING, b STRING", keys))
    target = table("t").create(ferry.declare("a STRING, b STRING, bucket_no INT"))
    for bucket in range(3):
        ferry.copy_bucket(source, target, ["a", "b"], bucket, 3)
    buckets = {(row.a, row.b): row.bucket_no for row in target.read().collect()}
    assert target.count() == 6
    assert (
        len({buckets[key] for key in keys[:4]})
        == len({buckets[key] for key in keys[4:]})
        == 1
    )


class TestRejects:
    STRICT = "id INT NOT NULL, amount DECIMAL(4,2), day DATE, name VARCHAR(3)"
    ROWS = [
        (1, Decimal("99.99"), "2024-01-01", "é未😀"),
        (2, None, None, None),
        (None, Decimal("100.00"), None, "long"),
        (4, Decimal("-100.00"), None, "long"),
        (5, None, "2024-02-30", None),
        (6, None, None, "abc "),
    ]

    @pytest.fixture
    def source(self, spark):
        schema = "id INT, amount DECIMAL(9,2), day STRING, name STRING"
        return ferry.View(create_df(spark, schema, self.ROWS))

    def test_rejects_include_original_row_and_first_error(
        self, spark, table, tmp_path, source
    ):
        target = table("t").create(ferry.declare(self.STRICT))
        rejects = ferry.Rejects(str(tmp_path / "rejects"), limit=4)
        report = ferry.copy_table(source, target, match="name", rejects=rejects)
        assert (ids(target), report.rows_rejected) == ([1, 2], 4)
        reasons = ["missing_id", "amount_too_large", "day_invalid", "name_too_long"]
        expected = {(*row, reason): 1 for row, reason in zip(self.ROWS[2:], reasons)}
        assert to_multiset(spark.read.parquet(rejects.folder)) == expected

    def test_exceeding_reject_limit_aborts_load(self, spark, table, tmp_path, source):
        target = table("t").create_as(
            create_df(spark, self.STRICT, [(9, None, None, None)])
        )
        rejects = ferry.Rejects(str(tmp_path / "rejects"), limit=3)
        with pytest.raises(errors.RejectLimitExceededError):
            ferry.copy_table(
                source, target, match="name", mode="replace", rejects=rejects
            )
        assert ids(target) == [9]

    @pytest.mark.parametrize(
        "destination, loaded",
        [
            ({"to_partition": "M202401"}, [1, 2]),
            ({"to_subpartition": "M202401_b"}, [2]),
        ],
    )
    def test_rejects_rows_outside_target_partition(
        self, spark, table, tmp_path, destination, loaded
    ):
        days = [date(2024, 1, 1), date(2024, 1, 31), date(2024, 2, 1), None]
        df = create_df(
            spark, "id INT, day DATE, feed STRING", list(zip(range(1, 5), days, "abbb"))
        )
        target = table("t").create(
            df.schema, ferry.Partitioning("month", "day", "feed")
        )
        rejects = ferry.Rejects(str(tmp_path / "rejects"))
        report = ferry.copy_table(
            ferry.View(df), target, rejects=rejects, **destination
        )
        assert (ids(target), report.rows_rejected) == (loaded, 4 - len(loaded))
        ferry.copy_table(ferry.View(df), target, mode="replace")
        assert ids(target) == [1, 2, 3, 4]
