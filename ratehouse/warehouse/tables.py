"""Catalog tables and their three write strategies.

Plain Parquet has no ``MERGE``, ``UPDATE`` or ``DELETE``, so a job computes the new rows and then
appends them, overwrites their date partitions, or publishes a new version of the table. All three
assume one writer per table at a time.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratehouse.folders import Folder
from ratehouse.functions.times import in_dates, in_date_range
from ratehouse.operators.constraints import enforce_keys
from ratehouse.operators.joins import null_safe_join


@dataclass(frozen=True)
class Table:
    """A Parquet table registered as ``name`` and stored at ``location``.

    ``keys`` is the primary key, ``required`` lists the non-nullable columns, and ``defaults`` maps
    columns to the SQL expressions used when an append omits them.
    """

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    keys: Sequence[str] = ()
    required: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Create the table if it does not exist, registering any data at the location unchanged."""
        self._register(self.location)

    def read(self) -> DataFrame:
        """Return the table's current contents, with columns in schema order."""
        return self.spark.table(self.name).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as is, matching columns by name."""
        self._insert("INTO", df)

    def record(self, df: DataFrame) -> None:
        """Append only the rows with new keys, so that reruns are idempotent."""
        self._append_absent(df, self.read())

    def check(self, df: DataFrame) -> None:
        """Raise if ``df`` violates the table's primary key or not-null constraints."""
        if self.keys:
            enforce_keys(df, self.keys, self.required)

    def _append_absent(self, df: DataFrame, existing_df: DataFrame) -> None:
        self.append(
            null_safe_join(
                df.select(*self.schema.names), existing_df, self.keys, "left_anti"
            )
        )

    def _register(self, location: str, table_clauses: str = "") -> bool:
        """Register the table in the catalog. Return False if it already exists."""
        if self.spark.catalog.tableExists(self.name):
            self._refuse_foreign_table()
            return False
        folder = Folder(self.spark, location)
        folder.create()
        columns_ddl = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}"
            + (
                f" DEFAULT {self.defaults[column.name]}"
                if column.name in self.defaults
                else ""
            )
            for column in self.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet {table_clauses} "
            f"LOCATION {sql_string_literal(folder.absolute_location)}"
        )
        return True

    def _refuse_foreign_table(self) -> None:
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).first()
        registered_path = unquote(json.loads(description)["location"])
        expected_path = unquote(Folder(self.spark, self.location).absolute_location)
        if not PurePosixPath(registered_path).is_relative_to(expected_path):
            raise ValueError(
                f"the catalog's {self.name} is at {registered_path}, not at {expected_path}"
            )

    def _deal_to_writers(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _insert(self, mode: str, df: DataFrame) -> None:
        statement = f"INSERT {mode} {self.name} BY NAME SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=self._deal_to_writers(df))
        # A streaming micro-batch has its own SparkSession, so refresh the table in this one.
        self.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class DatePartitionedTable(Table):
    """A table partitioned by ``day``, so that a load reads and overwrites only its own partitions.

    Set ``rebuildable`` if a rerun can regenerate any partition without its existing rows, and
    ``sparse`` if every partition has only a few rows.
    """

    day: str = "close_date"
    rebuildable: bool = False
    sparse: bool = False

    DUE = "_DUE"

    def create(self) -> None:
        has_data = Folder(self.spark, self.location).exists()
        table_clauses = (
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self.day})"
        )
        if self._register(self.location, table_clauses) and has_data:
            self.refresh()

    def refresh(self) -> None:
        """Register partitions written by another application."""
        self.spark.catalog.recoverPartitions(self.name)

    def read_range(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions from ``start_date`` through ``end_date``."""
        return self.read().filter(in_date_range(self.day, start_date, end_date))

    def read_days(self, dates: Sequence[date | None]) -> DataFrame:
        """Read the partitions for the given dates."""
        return self.read().filter(in_dates(self.day, dates))

    def append(self, df: DataFrame) -> None:
        self.recover()
        super().append(df)

    def record_days(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Like :meth:`record` for rows on the given dates, but scan only those partitions."""
        self._append_absent(df, self.read_days(dates))

    def replace(self, df: DataFrame) -> None:
        """Validate ``df`` and overwrite the partitions it covers, leaving the others unchanged.

        The data is materialized once, in a sibling directory that is kept until every partition is
        swapped in. If the application crashes midway, :meth:`recover` finishes from that copy.
        A rebuildable table does not need the copy and is overwritten directly.
        """
        if self.rebuildable:
            self.check(df)
            self._insert("OVERWRITE", df.select(*self.schema.names))
            return
        self.recover()
        pending_folder = self._pending()
        write_id = uuid.uuid4().hex
        cleanup = pending_folder.claim(write_id)
        try:
            output_df = df.select(*self.schema.names).to(self.schema)
            output_df.write.mode("append").parquet(
                f"{pending_folder.location}/{write_id}"
            )
            self.check(self._saved(write_id))
        except Exception:
            cleanup()
            raise
        pending_folder.touch(f"{write_id}/{self.DUE}")
        self._swap_in(write_id)
        cleanup()

    def recover(self) -> None:
        """Complete any interrupted partition overwrite. Called before writing new data."""
        for marker in self._pending().glob(f"*/{self.DUE}"):
            self._swap_in(marker.split("/")[0])

    def _pending(self) -> Folder:
        return Folder(self.spark, f"{self.location}.pending")

    def _saved(self, write_id: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.location}.pending/{write_id}"
        )

    def _swap_in(self, write_id: str) -> None:
        self._insert("OVERWRITE", self._saved(write_id))
        self._pending().rename(f"{write_id}/{self.DUE}", f"{write_id}/_SWAPPED")

    def _deal_to_writers(self, df: DataFrame) -> DataFrame:
        if self.sparse:
            # Size-based rebalancing would leave one task writing years of partitions sequentially.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            return df.repartition(num_partitions, self.day)
        # Rebalancing writes one file per small partition and splits large ones.
        return df.hint("rebalance", self.day)


@dataclass(frozen=True)
class VersionedTable(Table):
    """A table whose full contents are replaced atomically.

    Each version is a numbered directory. The catalog points to it only after it is written,
    validated and marked as published. Older versions are retained for in-flight readers and audits;
    only a job that publishes more than ``kept_versions`` in one run deletes its own oldest ones.
    """

    kept_versions: int = 10
    _removers: deque[Callable[[], None]] = field(default_factory=deque, repr=False)

    PUBLISHED = "_PUBLISHED"

    def create(self) -> None:
        markers = Folder(self.spark, self.location).glob(f"v[0-9]*/{self.PUBLISHED}")
        version = markers[-1].split("/")[0] if markers else self._version_name(0)
        if not self._register(f"{self.location}/{version}") and markers:
            self._point_to(version)

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as the next version. A failure leaves the table unchanged."""
        folder = Folder(self.spark, self.location)
        version_numbers = [
            int(name.removeprefix("v")) for name in folder.glob("v[0-9]*")
        ]
        version = self._version_name(max(version_numbers, default=0) + 1)
        path = f"{self.location}/{version}"
        cleanup = folder.claim(version)
        df.select(*self.schema.names).to(self.schema).write.mode("append").parquet(path)
        self.check(self.spark.read.schema(self.schema).parquet(path))
        folder.touch(f"{version}/{self.PUBLISHED}")
        self._point_to(version)
        self._removers.append(cleanup)
        if len(self._removers) > max(self.kept_versions, 1):
            self._removers.popleft()()

    def _point_to(self, version: str) -> None:
        location = Folder(self.spark, f"{self.location}/{version}").absolute_location
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(location)}"
        )

    @staticmethod
    def _version_name(number: int) -> str:
        return f"v{number:09d}"


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema in the catalog if it does not exist."""
    absolute_path = Folder(spark, location).absolute_location
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql_string_literal(absolute_path)}"
    )


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
