"""Tables and queries in a relational database, accessed over JDBC.

Spark commits each task's rows separately, so a task retried after an executor loss can insert
duplicates. Loads therefore write to a staging table first. Once its row count matches the input,
a single database transaction deletes the old rows and inserts the new ones.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date, datetime, time
from decimal import Decimal
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry import storage
from tableferry.errors import RowCountMismatchError, OptionError, TargetExistsError
from tableferry.frames import Condition, holds, quoted, create_local_df
from tableferry.functions.keys import KeyRange, with_shard_numbers
from tableferry.functions.partitions import (
    PARTITION,
    Partition,
    Partitioning,
    PartitionSet,
)
from tableferry.functions.schemas import declared_length, get_field, type_class
from tableferry.functions.sqltext import (
    substitute_bind_markers,
    substitute_identifiers,
    jdbc_literal,
    strip_trailing_semicolon,
)
from tableferry.sources.table import Target, View, generate_staging_name

log = logging.getLogger(__name__)

# Default fetch and batch sizes in rows, and the connection limit for a single read or load.
FETCH_SIZE = 5_000
BATCH_SIZE = 40_000
MAX_CONNECTIONS = 20

STAGING_ATTEMPTS = 3

# Column types declared with a precision and scale, and those declared with a length.
_SCALED_TYPES = {"DECIMAL", "NUMERIC", "NUMBER"}
_SIZED_TYPES = {
    "CHAR",
    "NCHAR",
    "VARCHAR",
    "NVARCHAR",
    "VARCHAR2",
    "NVARCHAR2",
    "CLOB",
    "RAW",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection settings. ``properties`` go to the driver and hold credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_rows: int = FETCH_SIZE
    batch_rows: int = BATCH_SIZE
    connections: int = 4

    def __post_init__(self):
        if not 1 <= self.connections <= MAX_CONNECTIONS:
            raise OptionError(f"connections must be between 1 and {MAX_CONNECTIONS}")

    @property
    def options(self) -> dict[str, str]:
        """The options for Spark's JDBC reader and writer."""
        return {
            "fetchsize": str(self.fetch_rows),
            "batchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    def table(
        self,
        name: str,
        partitioning: Partitioning | None = None,
        split_on: str | None = None,
    ) -> DatabaseTable:
        """Return a table in this database."""
        return DatabaseTable(self, name, partitioning, split_on)

    def query(
        self,
        sql: str,
        parameters: Mapping[str, object] | None = None,
        split_on: str | None = None,
    ) -> View:
        """Push down a SELECT written in the database's dialect and return a view of the result.

        Use ``IDENTIFIER(:name)`` for tables and ``:name`` for values. Spark's reader cannot bind
        parameters, so they are inlined as literals. If ``split_on`` names a result column, each
        connection runs the query for one range of that column.
        """
        parameters = parameters or {}
        sql = substitute_bind_markers(
            substitute_identifiers(strip_trailing_semicolon(sql), parameters),
            parameters,
            jdbc_literal,
        )
        # The newline stops a trailing SQL comment from commenting out the closing parenthesis.
        return View(
            self.table(f"({sql}\n) selected", split_on=split_on).read(), "query"
        )

    def table_names(self, schema: str) -> list[str]:
        """List the table names in a schema, in the case used by the database."""
        with self.transaction() as cursor:
            metadata = cursor.getConnection().getMetaData()
            schema_name = _normalize_identifier(metadata, schema)
            result_set = metadata.getTables(None, schema_name, "%", None)
            tables = _fetch_rows(result_set, "TABLE_SCHEM", "TABLE_TYPE", "TABLE_NAME")
        return sorted(
            name
            for owner, kind, name in tables
            if owner == schema_name and kind == "TABLE"
        )

    def prepare(self, sql: str, parameters: Mapping[str, object]) -> Callable[[], int]:
        """Validate a statement's parameters and return a function that binds and executes it.

        The returned function commits and returns the number of affected rows.
        """
        bind_values = []

        def bind_parameter(value: object) -> str:
            bind_values.append(self._to_java(value))
            return "?"

        prepared_sql = substitute_bind_markers(
            substitute_identifiers(sql, parameters), parameters, bind_parameter
        )

        def execute_statement() -> int:
            with self.transaction() as cursor:
                if not bind_values:
                    cursor.execute(prepared_sql)
                    return max(cursor.getUpdateCount(), 0)
                with closing(
                    cursor.getConnection().prepareStatement(prepared_sql)
                ) as statement:
                    for index, value in enumerate(bind_values, start=1):
                        statement.setObject(index, value)
                    statement.execute()
                    return max(statement.getUpdateCount(), 0)

        return execute_statement

    def execute(self, *statements: str) -> list[int]:
        """Execute statements in one transaction and return the affected row count for each."""
        with self.transaction() as cursor:
            return [cursor.executeUpdate(statement) for statement in statements]

    def fetch_row(self, sql: str) -> list[str | None]:
        """Return the single row of an aggregate query as strings, without starting a Spark job."""
        with self.transaction() as cursor:
            result_set = cursor.executeQuery(sql)
            result_set.next()
            column_count = result_set.getMetaData().getColumnCount()
            return [result_set.getString(index) for index in range(1, column_count + 1)]

    def quote(self, name: str) -> str:
        """Quote a column name using the database's JDBC dialect."""
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(name)

    @contextmanager
    def transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        jdbc_props = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_props.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_props)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    yield cursor
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    def _to_java(self, value: object) -> object:
        if isinstance(value, datetime):
            return self.spark._jvm.java.sql.Timestamp.valueOf(value.isoformat(" "))
        if isinstance(value, date):
            return self.spark._jvm.java.sql.Date.valueOf(value.isoformat())
        return value


class DatabaseTable(Target):
    """A JDBC table whose schema is read from the database. Loads preserve its definition.

    If ``split_on`` names a numeric or date column, reads use the configured number of connections,
    each covering an equal-width range of that column. Otherwise reads use a single connection.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        partitioning: Partitioning | None = None,
        split_on: str | None = None,
    ):
        self.spark = database.spark
        self.name = name
        self.partitioning = partitioning
        self.database = database
        self.has_one_reader = split_on is None
        self._split_on = split_on

    @cached_property
    def schema(self) -> StructType:
        return self._read().schema

    def exists(self) -> bool:
        """Return whether the table can be queried."""
        with self.database.transaction() as cursor:
            try:
                cursor.executeQuery(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
            except Py4JJavaError:
                return False
        return True

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return int(self.database.fetch_row(f"SELECT COUNT(*) FROM {self.name}")[0])

    def column_definitions(self) -> list[str]:
        """Return each column's DDL as declared in the database: name, type, size and NOT NULL."""
        with self.database.transaction() as cursor:
            metadata = cursor.executeQuery(
                f"SELECT * FROM {self.name} WHERE 1 = 0"
            ).getMetaData()
            return [
                f"{self.database.quote(metadata.getColumnName(index))} {_get_declared_type(metadata, index)}"
                for index in range(1, metadata.getColumnCount() + 1)
            ]

    def primary_key(self) -> list[str]:
        """Return the primary key columns in order, or an empty list if there is no primary key."""
        with self.database.transaction() as cursor:
            connection = cursor.getConnection()
            metadata = connection.getMetaData()
            *qualifiers, table = (
                _normalize_identifier(metadata, x)
                for x in re.findall('"[^"]+"|[^.]+', self.name)
            )
            schema = qualifiers[-1] if qualifiers else connection.getSchema()
            key_rows = _fetch_rows(
                metadata.getPrimaryKeys(None, schema, table), "KEY_SEQ", "COLUMN_NAME"
            )
        return [name for _, name in sorted(key_rows, key=lambda row: int(row[0]))]

    def partition_values(self, level: str, partition_filter: Column) -> DataFrame:
        column_list = ", ".join(
            map(self._quoted, self.require_partitioning(level).columns)
        )
        return self.database.query(
            f"SELECT DISTINCT {column_list} FROM {self.name}"
        ).read()

    def read_ranges(
        self,
        key: str,
        ranges: Sequence[KeyRange],
        partitions: PartitionSet | None = None,
    ) -> DataFrame:
        """Read each key range over its own connection; the first also reads null keys."""
        if len(ranges) > MAX_CONNECTIONS:
            raise OptionError(
                f"at most {MAX_CONNECTIONS} ranges can be read side by side"
            )
        key_col = self._quoted(key)
        predicates = [
            f"{key_col} BETWEEN {jdbc_literal(shard.low)} AND {jdbc_literal(shard.high)}"
            for shard in ranges
            if shard.low is not None
        ]
        predicates[:1] = [" OR ".join([*predicates[:1], f"{key_col} IS NULL"])]
        sharded_view = View(
            self._read(predicates=predicates), self.name, self.partitioning
        )
        return with_shard_numbers(sharded_view.read(partitions), key, ranges)

    def create(self, schema: StructType) -> Self:
        if self.exists():
            raise TargetExistsError(f"table {self.name} exists already")
        self._write_new(
            create_local_df(self.spark, [], schema), _build_varchar_column_types(schema)
        )
        return self

    @contextmanager
    def creating(self, schema: StructType) -> Iterator[None]:
        with self.create(schema)._dropped_on_failure():
            yield

    @contextmanager
    def creating_like(self, source: DatabaseTable) -> Iterator[None]:
        """Like ``creating``, copying a table's columns and primary key from a compatible database."""
        if self.exists():
            raise TargetExistsError(f"table {self.name} exists already")
        definitions = source.column_definitions()
        if key_cols := ", ".join(map(self.database.quote, source.primary_key())):
            definitions.append(
                f"CONSTRAINT pk_{storage.generate_unique_id()} PRIMARY KEY ({key_cols})"
            )
        self.database.execute(f"CREATE TABLE {self.name} ({', '.join(definitions)})")
        with self._dropped_on_failure():
            yield

    def append(self, df: DataFrame) -> int:
        return self._load(df, deletions=[])

    def replace(
        self,
        df: DataFrame,
        partitions: PartitionSet | None = None,
        where: Condition | None = None,
    ) -> int:
        """Replace rows in one transaction. ``where`` must be a SQL string valid in both engines.

        Spark's semantics take precedence, since Spark selected the new rows. Existing rows that
        match only in the database (e.g. because it ignores case or trailing spaces) are reinserted
        with the new rows. The load is rejected if new rows match in Spark but not in the database.
        """
        if where is not None and (not isinstance(where, str) or "\\" in where):
            raise OptionError(
                "a condition for a database must be SQL text without backslashes"
            )
        predicates = ["1 = 1"]
        if partitions is not None:
            predicates = [
                self._condition(part, partitions.level) for part in partitions.members
            ]
        filter_clause = f" AND ({where})" if where else ""
        deletions = [
            f"DELETE FROM {self.name} WHERE {predicate}{filter_clause}"
            for predicate in predicates
        ]
        if where is None:
            return self._load(df, deletions)
        matched_df = self.database.query(
            f"SELECT * FROM {self.name} WHERE {where}"
        ).read()
        retained_df = (
            View(matched_df, self.name, self.partitioning)
            .read(partitions)
            .where(~holds(where))
        )
        with storage.materialized(retained_df) as retained_df:
            return (
                self._load(df.unionByName(retained_df), deletions, where)
                - retained_df.count()
            )

    def _scan(self) -> DataFrame:
        if self._split_on is None:
            return self._read()
        column = self._quoted(self._split_on)
        low, high = self.database.fetch_row(
            f"SELECT MIN({column}), MAX({column}) FROM {self.name}"
        )
        if low is None:
            return self._read()
        if type_class(get_field(self.schema, self._split_on)) == "number":
            low, high = (str(int(Decimal(bound))) for bound in (low, high))
        partition_options = {
            "partitionColumn": column,
            "lowerBound": low,
            "upperBound": high,
        }
        return self._read(
            numPartitions=str(self.database.connections), **partition_options
        )

    def _read(self, predicates: list[str] | None = None, **options: str) -> DataFrame:
        options = {**self.database.options, **options}
        url = self.database.url
        return self.spark.read.jdbc(
            url, self.name, predicates=predicates, properties=options
        )

    def _quoted(self, name: str) -> str:
        return self.database.quote(get_field(self.schema, name).name)

    def _condition(self, partition: Partition, level: str) -> str:
        """Build a portable SQL predicate that selects a partition by date range or value."""
        comparisons = partition.comparisons(self.require_partitioning(level))
        if len({name for name, _, _ in comparisons}) < (1 if level == PARTITION else 2):
            raise OptionError(
                f"{self.name} cannot tell which of its rows are in {partition.name}"
            )
        predicates = []
        for name, operator, bound in comparisons:
            column_type = type_class(get_field(self.schema, name))
            if isinstance(bound, str):
                bound = {"number": Decimal, "date": date.fromisoformat}.get(
                    column_type, str
                )(bound)
            if type(bound) is date and column_type == "timestamp":
                bound = datetime.combine(bound, time())
            predicates.append(f"{self._quoted(name)} {operator} {jdbc_literal(bound)}")
        return " AND ".join(predicates)

    def _write_new(self, df: DataFrame, column_types: str) -> None:
        options = {
            **self.database.options,
            "numPartitions": str(self.database.connections),
        }
        if column_types:
            options["createTableColumnTypes"] = column_types
        df.write.jdbc(self.database.url, self.name, "errorifexists", options)

    def _load(
        self, df: DataFrame, deletions: list[str], where: str | None = None
    ) -> int:
        # Materialize first so the data is computed once with full cluster parallelism, regardless
        # of the number of JDBC connections or retries.
        with storage.materialized(df) as materialized_df:
            row_count = materialized_df.count()
            for _ in range(STAGING_ATTEMPTS):
                if self._load_through_staging(
                    materialized_df, row_count, deletions, where
                ):
                    return row_count
                log.warning(
                    "a repeated task doubled rows for %s; staging them again", self.name
                )
        raise RowCountMismatchError(
            f"rows for {self.name} were doubled in {STAGING_ATTEMPTS} attempts"
        )

    def _load_through_staging(
        self,
        df: DataFrame,
        expected_count: int,
        deletions: list[str],
        where: str | None,
    ) -> bool:
        staging = self.database.table(generate_staging_name(self.name))
        # On Derby, Spark binds null strings as null CLOBs, which VARCHAR columns reject.
        column_types = (
            ""
            if self.database.url.startswith("jdbc:derby:")
            else _build_varchar_column_types(self.schema)
        )
        try:
            staging._write_new(df, column_types)
            if staging.count() != expected_count:
                return False
            column_list = ", ".join(
                self.database.quote(name) for name in self.schema.names
            )
            insert_sql = f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging.name}"
            self._swap_rows(
                deletions, insert_sql, where, df.where(where).count() if where else 0
            )
            return True
        finally:
            staging._drop()

    def _swap_rows(
        self,
        deletions: list[str],
        insert_sql: str,
        where: str | None,
        expected_matches: int,
    ) -> None:
        """Delete and insert in one transaction; roll back if too few new rows match ``where``."""
        with self.database.transaction() as cursor:

            def count_matches() -> int:
                count_sql = f"SELECT COUNT(*) AS n FROM {self.name} WHERE {where}"
                return (
                    int(_fetch_rows(cursor.executeQuery(count_sql), "n")[0][0])
                    if where
                    else 0
                )

            for delete_sql in deletions:
                cursor.executeUpdate(delete_sql)
            matches_before = count_matches()
            cursor.executeUpdate(insert_sql)
            if count_matches() - matches_before < expected_matches:
                raise OptionError(
                    f"{self.name} does not read the filter {where!r} as Spark does"
                )

    @contextmanager
    def _dropped_on_failure(self) -> Iterator[None]:
        try:
            yield
        except Exception:
            self._drop()
            vars(self).pop("schema", None)
            raise

    def _drop(self) -> None:
        try:
            self.database.execute(f"DROP TABLE {self.name}")
        except Py4JJavaError as error:
            log.warning(
                "could not drop %s: %s", self.name, error.java_exception.getMessage()
            )


def _fetch_rows(result_set: JavaObject, *column_names: str) -> list[tuple]:
    """Fetch the given columns of a small JDBC result set as strings."""
    return [
        tuple(map(result_set.getString, column_names))
        for _ in iter(result_set.next, False)
    ]


def _normalize_identifier(metadata: JavaObject, name: str) -> str:
    if name.startswith('"'):
        return name.strip('"')
    if metadata.storesUpperCaseIdentifiers():
        return name.upper()
    return name.lower() if metadata.storesLowerCaseIdentifiers() else name


def _get_declared_type(metadata: JavaObject, index: int) -> str:
    type_name = metadata.getColumnTypeName(index)
    precision = metadata.getPrecision(index)
    if precision and type_name.upper() in _SCALED_TYPES:
        type_name += f"({precision}, {metadata.getScale(index)})"
    elif 0 < precision < 2**31 - 1 and type_name.upper() in _SIZED_TYPES:
        type_name += f"({precision})"
    return type_name if metadata.isNullable(index) else f"{type_name} NOT NULL"


def _build_varchar_column_types(schema: StructType) -> str:
    """Format the string columns that have a declared length as ``name VARCHAR(n)``."""
    lengths = {column.name: declared_length(column) for column in schema}
    return ", ".join(
        f"{quoted(name)} VARCHAR({size})" for name, size in lengths.items() if size
    )


@contextmanager
def embedded_database(spark: SparkSession, **settings: int) -> Iterator[Database]:
    """Yield an empty in-memory Derby database for trying out jobs, and drop it on exit.

    Derby ships with Spark and needs no server. It requires a local session, because executors in
    other processes cannot access it.
    """
    if not storage.is_local(spark):
        raise OptionError(
            "an embedded database cannot be seen by the executors of a cluster"
        )
    java = spark._jvm.java
    if java.lang.System.getProperty("derby.stream.error.method") is None:
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:ferry_{storage.generate_unique_id()}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, **settings)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
