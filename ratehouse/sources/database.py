"""Read and write relational database tables over JDBC.

Spark tasks commit independently, so a task retried after its commit writes duplicates. Tasks
therefore write only to a work table, which is copied to the target in one database transaction.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from ratehouse import schemas
from ratehouse.functions.times import in_date_range
from ratehouse.session import is_single_process, pin

logger = logging.getLogger(__name__)

URL_SETTING = "spark.ratehouse.jdbc.url"

_JDBC_BATCH_SIZE = "10000"
_MAX_UPLOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Warehouse tables at a JDBC ``url``, with table names prefixed by ``prefix``.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source and to each
    connection. ``connections`` limits how many tasks access the database concurrently.
    ``text_type`` is the database's SQL type for unbounded text.
    """

    spark: SparkSession
    url: str = field(repr=False)
    prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str = "TEXT"

    @property
    def staging(self) -> "DatabaseTable":
        return DatabaseTable(self, f"{self.prefix}quotes", schemas.STAGING, "seq")

    @property
    def dimension(self) -> "DatabaseTable":
        name = f"{self.prefix}dim_currency"
        return DatabaseTable(
            self, name, schemas.DIMENSION, "currency_id", ("currency_id",)
        )

    @property
    def fact(self) -> "DatabaseTable":
        name = f"{self.prefix}fact_quote"
        return DatabaseTable(
            self, name, schemas.FACT, "currency_code", schemas.QUOTE_KEY
        )

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes SQL in one transaction and returns the update count."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            yield lambda sql: (
                0 if statement.execute(sql) else statement.getLargeUpdateCount()
            )
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def execute(self, sql: str) -> None:
        """Execute a single statement in its own transaction."""
        with self.transaction() as execute_sql:
            execute_sql(sql)

    def reader(self) -> DataFrameReader:
        options = {
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return self.spark.read.format("jdbc").options(**options, url=self.url)

    def upload(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table`` with at-least-once semantics."""
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": self.connections,
            **self.options,
        }
        df.write.format("jdbc").mode("append").save(
            **options, url=self.url, dbtable=table
        )


class DuplicateRowsError(RuntimeError):
    """A work table's row count differs from the source because a committed task was retried."""


@dataclass(frozen=True)
class DatabaseTable:
    """A table with primary key ``keys``. JDBC reads are partitioned by the integer column
    ``split_by`` rather than by date to avoid skew, since one date may hold most of the rows.
    """

    database: Database
    name: str
    schema: StructType
    split_by: str
    keys: Sequence[str] = ()

    def exists(self) -> bool:
        try:
            self.database.execute(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            # SQLSTATE class 42 includes undefined table errors.
            if not str(error.java_exception.getSQLState()).startswith("42"):
                raise
            return False
        return True

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not self.exists():
            pk_clause = (
                f", PRIMARY KEY ({_format_column_list(self.keys)})" if self.keys else ""
            )
            self.database.execute(
                f"CREATE TABLE {self.name} ({self._columns()}{pk_clause})"
            )

    def read(self) -> DataFrame:
        """Read all rows. Every Spark action queries the database again."""
        return self._read("1 = 1")

    def read_range(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive ``close_date`` range, pushing the filter down to the database."""
        between_clause = f"BETWEEN {{d '{start_date.isoformat()}'}} AND {{d '{end_date.isoformat()}'}}"
        return self._read(f'"close_date" {between_clause}').filter(
            in_date_range("close_date", start_date, end_date)
        )

    def append(self, df: DataFrame) -> int:
        """Atomically append ``df``, matching columns by name, and return the inserted row count."""
        return self.replace(df, on=())

    def replace(self, df: DataFrame, on: Sequence[str]) -> int:
        """Upsert ``df``, replacing existing rows that match on the key columns ``on``.

        The write is atomic and leaves other rows unchanged. Returns the number of rows inserted.
        """
        self.create()
        df = pin(df.select(*self.schema.names))
        row_count = df.count()
        for retries_left in reversed(range(_MAX_UPLOAD_ATTEMPTS if row_count else 0)):
            try:
                self._replace_once(df, row_count, on)
                break
            except DuplicateRowsError as error:
                if not retries_left:
                    raise
                logger.warning("%s; uploading them again", error)
        return row_count

    def _replace_once(
        self, df: DataFrame, expected_count: int, on: Sequence[str]
    ) -> None:
        work_table = f"work_{uuid.uuid4().hex}"
        columns = _format_column_list(self.schema.names)
        join_condition = " AND ".join(
            f'{work_table}."{name}" = {self.name}."{name}"' for name in on
        )
        self.database.execute(f"CREATE TABLE {work_table} ({self._columns()})")
        try:
            self.database.upload(df, work_table)
            if on:
                self.database.execute(
                    f"CREATE INDEX {work_table}_on ON {work_table} ({_format_column_list(on)})"
                )
            with self.database.transaction() as execute_sql:
                if on:
                    execute_sql(
                        f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {work_table} WHERE {join_condition})"
                    )
                count_check = f"(SELECT COUNT(*) FROM {work_table}) = {expected_count}"
                source_query = f"SELECT {columns} FROM {work_table} WHERE {count_check}"
                if (
                    execute_sql(f"INSERT INTO {self.name} ({columns}) {source_query}")
                    != expected_count
                ):
                    raise DuplicateRowsError(f"some rows for {self.name} arrived twice")
        finally:
            self.database.execute(f"DROP TABLE {work_table}")

    def _read(self, bounds_predicate: str) -> DataFrame:
        bounds_columns = (
            f'MIN("{self.split_by}") AS lowest, MAX("{self.split_by}") AS highest'
        )
        bounds_query = (
            f"SELECT {bounds_columns} FROM {self.name} WHERE {bounds_predicate}"
        )
        lower_bound, upper_bound = (
            self.database.reader().load(query=bounds_query).first()
        )
        df = self.database.reader().load(
            dbtable=self.name,
            partitionColumn=self.split_by,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.database.connections,
        )
        return df.select(*self.schema.names)

    def _columns(self) -> str:
        type_overrides = {
            "string": self.database.text_type,
            "timestamp_ntz": "TIMESTAMP",
        }
        column_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        return ", ".join(
            f'"{name}" {type_overrides.get(data_type, data_type)}'
            + " NOT NULL" * (name in self.keys)
            for name, data_type in column_types.items()
        )


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a database with a unique table prefix and drop its tables on exit.

    Connects to ``spark.ratehouse.jdbc.url``. If that is unset, local mode falls back to the
    embedded Derby bundled with Spark, which runs in memory, opens no port and is not visible to
    other processes.
    """
    prefix = f"trial_{uuid.uuid4().hex}_"
    if url := spark.conf.get(URL_SETTING, None):
        database = Database(spark, url, prefix)
    elif is_single_process(spark):
        # Derby would otherwise leave a log file in the working directory.
        java_system = spark.sparkContext._jvm.java.lang.System
        java_system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        database = Database(
            spark, "jdbc:derby:memory:ratehouse;create=true", prefix, text_type="CLOB"
        )
    else:
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    try:
        yield database
    finally:
        for table in (database.staging, database.dimension, database.fact):
            if table.exists():
                database.execute(f"DROP TABLE {table.name}")


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
