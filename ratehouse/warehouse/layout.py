"""Warehouse table definitions and storage layout."""

import uuid
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratehouse import schemas
from ratehouse.functions.times import MARKET_ZONE
from ratehouse.session import run_concurrently, make_scratch_path
from ratehouse.warehouse.tables import (
    DatePartitionedTable,
    Table,
    VersionedTable,
    create_schema,
)

STAGING_SCHEMA = "staging"
WAREHOUSE_SCHEMA = "warehouse"

Kind = TypeVar("Kind", bound=Table)


class Warehouse:
    """The tables stored under ``root``, in two schemas whose names start with ``prefix``.

    ``staging``, ``dimension`` and ``fact`` hold the data. Rejected input goes to audit tables:
    ``file_log`` records each file's validation result, ``quarantine`` the malformed and wrongly
    dated lines, ``keyless_rows`` the staged rows missing a date or code, and ``backdated_changes``
    the names that conflict with the stored history.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.staging = self._table(
            DatePartitionedTable,
            "quotes",
            schemas.STAGING,
            area=STAGING_SCHEMA,
            rebuildable=True,
        )
        self.dimension = self._table(
            VersionedTable,
            "dim_currency",
            schemas.DIMENSION,
            keys=["currency_id"],
            required=["valid_from"],
            defaults={"is_current": "true"},
        )
        self.fact = self._table(
            DatePartitionedTable,
            "fact_quote",
            schemas.FACT,
            keys=schemas.QUOTE_KEY,
            defaults={
                "processed_at": f"convert_timezone('{MARKET_ZONE}', localtimestamp())"
            },
        )
        self.file_log = self._file_log(
            "file_log", schemas.FILE_LOG, "verdict", sparse=True
        )
        self.quarantine = self._file_log("quarantine", schemas.QUARANTINE, "line_no")
        self.keyless_rows = self._log(
            "keyless_rows", schemas.STAGING, schemas.STAGING.names
        )
        self.backdated_changes = self._log(
            "backdated_changes",
            schemas.BACKDATED_CHANGES,
            ["effective_date", "currency_code", *schemas.NAME_COLUMNS],
        )

    def qualified(self, name: str, area: str = WAREHOUSE_SCHEMA) -> str:
        """Return the schema-qualified name of a table or view in this warehouse."""
        return f"{self.prefix}{area}.{name}"

    def add_table(
        self, kind: type[Kind], name: str, schema: StructType, **properties
    ) -> Kind:
        """Return an additional warehouse table, creating it if it does not exist."""
        table = self._table(kind, name, schema, **properties)
        self._create_schemas()
        table.create()
        return table

    def create(self) -> None:
        """Create any missing schemas and tables. This is idempotent."""
        self._create_schemas()
        audit_tables = (
            self.file_log,
            self.quarantine,
            self.keyless_rows,
            self.backdated_changes,
        )
        for table in (self.staging, self.dimension, self.fact, *audit_tables):
            table.create()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the reporting table ``name`` with ``df`` and return the written data."""
        schema = schemas.table_schema(
            **{column.name: column.dataType for column in df.schema}
        )
        table = self.add_table(VersionedTable, name, schema)
        table.replace(df)
        return table.read()

    def _create_schemas(self) -> None:
        for area in (STAGING_SCHEMA, WAREHOUSE_SCHEMA):
            create_schema(self.spark, self.prefix + area, f"{self.root}/{area}")

    def _table(
        self,
        kind: type[Kind],
        name: str,
        schema: StructType,
        area: str = WAREHOUSE_SCHEMA,
        **properties,
    ) -> Kind:
        location = f"{self.root}/{area}/{name}"
        return kind(
            self.spark, self.qualified(name, area), location, schema, **properties
        )

    def _log(self, name: str, schema: StructType, keys: list[str]) -> Table:
        return self._table(Table, name, schema, area=STAGING_SCHEMA, keys=keys)

    def _file_log(
        self, name: str, schema: StructType, extra_key: str, **properties
    ) -> DatePartitionedTable:
        keys = ["run_date", "fetch_id", extra_key]
        return self._table(
            DatePartitionedTable,
            name,
            schema,
            area=STAGING_SCHEMA,
            keys=keys,
            day="run_date",
            **properties,
        )


def make_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return a warehouse at a new path in the shared scratch directory, without creating tables."""
    return Warehouse(
        spark, make_scratch_path(spark, "warehouse"), f"trial_{uuid.uuid4().hex}_"
    )


def create_seeded_warehouse(
    spark: SparkSession,
    staging: DataFrame | None = None,
    dimension: DataFrame | None = None,
    fact: DataFrame | None = None,
) -> Warehouse:
    """Create a scratch warehouse seeded with the given DataFrames, for trial runs of a job."""
    warehouse = make_scratch_warehouse(spark)
    warehouse.create()
    tables = (warehouse.staging, warehouse.dimension, warehouse.fact)
    seeds = zip(tables, (staging, dimension, fact))
    run_concurrently(
        spark, (partial(table.append, df) for table, df in seeds if df is not None)
    )
    return warehouse
