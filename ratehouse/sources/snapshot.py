"""Read and write snapshots: directories of tables exported as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse import schemas

SNAPSHOT_SCHEMAS = {
    "file_fetches": schemas.FETCHES,
    "quote_lines": schemas.LINES,
    "staged_quotes": schemas.STAGING,
    "closing_quotes": schemas.FACT,
    "currency_versions": schemas.DIMENSION,
    "quote_payloads": schemas.PAYLOADS,
    "import_invoices": schemas.INVOICES,
    "price_list": schemas.PRICE_LIST,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot table, inferring its schema if it is not in ``SNAPSHOT_SCHEMAS``."""
    reader = (
        spark.read.schema(SNAPSHOT_SCHEMAS[name])
        if name in SNAPSHOT_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple snapshot tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a table to a snapshot, failing if the table already exists."""
    df.write.parquet(f"{folder}/{name}.parquet")
