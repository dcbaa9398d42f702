from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

import tableferry as ferry
from tableferry import errors
from tableferry.functions.keys import KeyRange
from tableferry.functions.schemas import declared_length
from tableferry.sources import DatabaseTable
from tests.helpers import to_multiset, create_df, ids


@pytest.fixture
def database(spark):
    with ferry.embedded_database(spark, batch_rows=2) as database:
        yield database


@pytest.fixture
def target(database):
    database.execute(
        "CREATE TABLE t (id INT PRIMARY KEY, name VARCHAR(5))",
        "INSERT INTO t VALUES (1, 'old')",
    )
    return database.table("t")


def named(spark, *rows):
    return ferry.View(create_df(spark, "id INT, name VARCHAR(5)", list(rows)))


def list_table_names(database):
    return ids(
        database.query("SELECT tablename FROM sys.systables WHERE tabletype = 'T'")
    )


@pytest.mark.parametrize("connections", [1, 3])
def test_values_round_trip_regardless_of_connection_count(spark, connections):
    rows = [
        (
            1,
            " é😀 ",
            date(1899, 12, 31),
            datetime(1940, 2, 29, 1, 2, 3, 120),
            Decimal("-0.01"),
        ),
        (2, "", None, None, None),
        (3, None, None, None, None),
    ]
    df = create_df(
        spark, "a INT, b STRING, c DATE, d TIMESTAMP_NTZ, e DECIMAL(19,2)", rows
    )
    with ferry.embedded_database(spark, connections=connections) as database:
        database.execute(
            "CREATE TABLE t (v INT, w VARCHAR(9), x DATE, y TIMESTAMP, z DEC(21,4))"
        )
        ferry.load_rows(df, database.table("t"), match="position")
        assert to_multiset(database.table("t").read()) == to_multiset(df)


def test_replace_preserves_schema_and_drops_staging_table(spark, database, target):
    source = named(spark, (1, "a"), (2, "b"))
    report = ferry.copy_table(source, target, mode="replace", count_target=True)
    assert (report.rows_before, report.rows_after) == (1, 2)
    assert declared_length(database.table("t").schema["NAME"]) == 5
    assert list_table_names(database) == ["T"]


def test_failed_load_leaves_database_unchanged(spark, database, target):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        ferry.copy_table(named(spark, (2, "a"), (2, "b")), target, mode="replace")
    with pytest.raises(errors.SchemaMismatchError):
        ferry.copy_table(
            ferry.View(spark.range(1)), target, match="position", mode="replace"
        )
    assert target.read().collect() == [(1, "old")]
    assert list_table_names(database) == ["T"]


def test_task_retry_does_not_duplicate_rows(spark, database, target, monkeypatch):
    original_write = DatabaseTable._write_new
    pending_retries = [True]

    def write_with_simulated_retry(staging, df, column_types):
        original_write(staging, df, column_types)
        if pending_retries and pending_retries.pop():
            database.execute(f"INSERT INTO {staging.name} SELECT * FROM {staging.name}")

    monkeypatch.setattr(DatabaseTable, "_write_new", write_with_simulated_retry)
    assert ferry.copy_table(named(spark, (2, "a")), target).rows_written == 1
    assert ids(target) == [1, 2]


@pytest.mark.parametrize("day_type", ["DATE", "TIMESTAMP"])
def test_partitions_and_filters_translate_to_delete_predicates(
    spark, database, day_type
):
    database.execute(f"CREATE TABLE t (id INT, booked {day_type})")
    partitioning = ferry.Partitioning("half_month", "booked")
    target = database.table("t", partitioning)
    days = [date(2024, 1, 15), date(2024, 1, 16), date(2024, 1, 31), date(2024, 2, 1)]

    def create_source(first_id):
        df = create_df(spark, "id INT, booked DATE", list(enumerate(days, first_id)))
        return ferry.View(df, partitioning=partitioning)

    ferry.copy_table(create_source(0), target, match="name")
    options = {"match": "name", "partition": "JAN_242"}
    ferry.copy_table(create_source(10), target, mode="replace_partitions", **options)
    assert ids(target) == [0, 3, 11, 12]
    ferry.copy_table(
        create_source(20),
        target,
        mode="replace_where",
        where="MOD(id, 2) = 1",
        **options,
    )
    assert ids(target) == [0, 3, 12, 21]


def test_replacing_subpartition_preserves_other_subpartitions(spark, database):
    database.execute("CREATE TABLE t (id INT, region INT, feed VARCHAR(9))")
    partitioning = ferry.Partitioning("value", "region", "feed")
    target = database.table("t", partitioning)
    partition_keys = [(1, "O'RBIT"), (1, "LUMEN"), (2, "O'RBIT"), (3, None)]

    def create_source(first_id):
        rows = [(n, *key) for n, key in enumerate(partition_keys, first_id)]
        return ferry.View(
            create_df(spark, "id INT, region INT, feed VARCHAR(9)", rows),
            "s",
            partitioning,
        )

    ferry.copy_table(create_source(0), target)
    ferry.copy_table(
        create_source(10), target, subpartition="^1_O", mode="replace_partitions"
    )
    with pytest.raises(errors.OptionError):
        ferry.copy_table(
            create_source(20), target, subpartition="^3", mode="replace_partitions"
        )
    assert ids(target) == [1, 2, 3, 10]


def test_query_schema_is_resolved_by_database(table, database, target):
    query = database.query("SELECT id * 2 AS twice, name FROM t -- all rows\n;")
    ferry.copy_table(query, table("landed"), mode="create")
    assert table("landed").read().collect() == [(2, "old")]
    assert declared_length(table("landed").schema["NAME"]) == 5


def test_create_mode_creates_database_table(spark, database):
    ferry.copy_table(
        named(spark, (1, None), (2, "b")), database.table("fresh"), mode="create"
    )
    assert ids(database.table("fresh")) == [1, 2]
    assert declared_length(database.table("fresh").schema["name"]) == 5
    with pytest.raises(errors.TargetExistsError):
        ferry.copy_table(named(spark, (3, "c")), database.table("fresh"), mode="create")


def test_sharded_copy_reads_all_ranges_and_null_keys(spark, table, database):
    keys_df = create_df(
        spark, "k BIGINT", [(key,) for key in [*[None] * 5, *range(-20, 20), 3, 3]]
    )
    source = database.table("source")
    ferry.load_rows(keys_df, source, mode="create")
    report = ferry.copy_sharded(source, table("t"), "k", 4, mode="create")
    assert to_multiset(table("t").read()) == to_multiset(keys_df)
    counts_df = source.read_ranges("k", report.shards).groupBy("shard_no").count()
    assert dict(counts_df.collect()) == {
        shard.shard_no: shard.row_count for shard in report.shards
    }


@pytest.mark.parametrize("column", ["amount", "booked"])
def test_partitioned_read_uses_multiple_connections_and_returns_all_rows(
    spark, database, column
):
    rows = [(Decimal(n) / 4, date(2024, 1, 16 + n)) for n in range(-15, 16)] + [
        (None, None)
    ]
    df = create_df(spark, "amount DECIMAL(5,2), booked DATE", rows)
    jdbc_table = database.table("t", split_on=column).create(df.schema)
    assert jdbc_table.read().collect() == []
    ferry.load_rows(df, jdbc_table)
    assert to_multiset(jdbc_table.read()) == to_multiset(df)
    assert jdbc_table.read().rdd.getNumPartitions() == database.connections


def test_database_source_supports_partition_discovery(spark, table, database):
    df = create_df(
        spark, "id INT, booked DATE", [(n, date(2024, n, 1)) for n in (1, 2, 2, 3)]
    )
    source = database.table("t", ferry.Partitioning("month", "booked"))
    ferry.load_rows(df, source, mode="create")
    ferry.copy_table(source, table("t"), partition="M20240[23]", mode="create")
    assert ids(table("t")) == [2, 2, 3]


def test_read_ranges_rejects_more_than_twenty_ranges(target):
    with pytest.raises(errors.OptionError):
        target.read_ranges("id", [KeyRange(n, n, n, 1) for n in range(1, 22)])


def test_repr_hides_credentials(spark):
    # The JDBC URL and password are dummy values.
    database = ferry.Database(
        spark, "jdbc:example://host?password=xyzzy", {"password": "xyzzy"}
    )
    assert "xyzzy" not in repr(database)


def test_replace_where_deletes_only_rows_matching_spark_predicate(
    spark, database, target
):
    database.execute("INSERT INTO t VALUES (2, 'USD'), (3, 'USD ')")
    source = named(spark, (4, "USD"), (5, "USD "))
    for _ in range(2):
        report = ferry.copy_table(
            source, target, where="name = 'USD'", mode="replace_where"
        )
        assert (ids(target), report.rows_written) == ([1, 3, 4], 1)
    with pytest.raises(errors.OptionError):
        ferry.copy_table(source, target, where="name <> 'USD'", mode="replace_where")
    assert ids(target) == [1, 3, 4]


def test_target_partition_is_cleared_even_if_no_rows_are_loaded(
    spark, database, tmp_path
):
    df = create_df(
        spark, "id INT, booked DATE", [(n, date(2024, n, 28)) for n in (1, 2, 3)]
    )
    target = database.table("t", ferry.Partitioning("month", "booked"))
    ferry.load_rows(df, target, mode="create")
    options = {
        "mode": "replace_partitions",
        "rejects": ferry.Rejects(f"{tmp_path}/rejects"),
    }
    with pytest.raises(errors.OptionError):
        ferry.copy_table(ferry.View(df), target, to_partition="FEB_242", **options)
    ferry.copy_table(
        ferry.View(df), target, where="id = 1", to_partition="M202402", **options
    )
    assert ids(target) == [1, 3]


def test_parameterized_queries_and_named_tables_support_partitioned_reads(
    spark, table, database
):
    ferry.load_rows(spark.range(40).toDF("N"), database.table("app.t"), mode="create")
    query = database.query("SELECT n FROM t WHERE n >= :low", {"low": 10}, split_on="n")
    assert (ids(query), query.read().rdd.getNumPartitions()) == (list(range(10, 40)), 4)
    target = table("t").create(query.schema)
    schema = target.name.partition(".")[0]
    ferry.copy_by_name(
        spark, ["app.t"], from_database=database, to_schema=schema, split_on="n"
    )
    assert (target.count(), len(target.read().inputFiles())) == (40, 4)
