"""Builders for small test tables and daily files. All quotes, invoices and names are synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ratehouse import schemas


def june(day: int) -> date:
    """Return the date for ``day``, counting June 1, 2025 as day 1. June 2 is a Monday."""
    return date(2025, 6, 1) + timedelta(days=day - 1)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted fields with null."""
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    typed_records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_staged_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a staging DataFrame from (day, code, type, symbol) tuples, numbered in input order."""
    return make_df(
        spark, schemas.STAGING, [(seq, *row) for seq, row in enumerate(rows, start=1)]
    )


def make_sell_rates_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a fact DataFrame from (day, code, sell rate) tuples."""
    return make_df(
        spark, schemas.FACT, [(day, code, None, rate) for day, code, rate in rows]
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        table = rows.select(*(columns or rows.columns)).toArrow()
        rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(map(tuple, rows))


def make_quote_line(
    day: date, code: int, symbol: str = "AAA", rate: str = "1,0"
) -> str:
    return f"{day:%d/%m/%Y};{code};A;{symbol};{rate};{rate};1,0;1,0"


def write_landing_file(
    landing_dir: Path, day: date, fetch_id: int, lines: Iterable[str]
) -> Path:
    """Write a landing file with a fetch time ``fetch_id`` minutes after 17:00 UTC on ``day``."""
    fetched_at = datetime(day.year, day.month, day.day, 17) + timedelta(
        minutes=fetch_id
    )
    folder = landing_dir / f"{day:%Y%m%d}" / f"{fetch_id}_{fetched_at:%Y%m%dT%H%M%S}Z"
    folder.mkdir(parents=True)
    path = folder / f"{day:%Y%m%d}.csv"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def list_data_files(table, pattern: str = "*") -> set[Path]:
    """Return the Parquet files in the partition or version directories matching ``pattern``."""
    return set(Path(table.location).glob(f"{pattern}/*.parquet"))
