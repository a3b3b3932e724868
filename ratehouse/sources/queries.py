"""Queries that run the sources and sinks against a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.operators.days import get_date_bounds
from ratehouse.operators.spreading import (
    repartition_if_needed,
    estimate_partition_count,
)
from ratehouse.schemas import QUOTE
from ratehouse.session import pin, make_scratch_path
from ratehouse.sources.database import trial_database
from ratehouse.sources.json_records import (
    TIME_COLUMNS,
    TimeEncoding,
    read_raw_records,
    write_records,
)
from ratehouse.sources.snapshot import read_table, read_tables
from ratehouse.warehouse.layout import make_scratch_warehouse


def json_records_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export staged quotes as JSON in both time encodings and return both objects for each row."""
    staged = read_table(spark, folder, "staged_quotes")
    output_dir = make_scratch_path(spark, "json-records")
    num_partitions = estimate_partition_count(spark, len(TimeEncoding) * staged.count())

    def export_and_read(
        encoding: TimeEncoding, suffix: str, time_type: str
    ) -> DataFrame:
        write_records(staged, f"{output_dir}/{encoding}", encoding)
        record = F.col("record")
        records = read_raw_records(
            spark, f"{output_dir}/{encoding}", TIME_COLUMNS
        ).select(
            "seq",
            F.col("json").alias(f"{encoding}_json"),
            *(
                record[name].cast(time_type).alias(f"{name}_{suffix}")
                for name in TIME_COLUMNS
            ),
        )
        return repartition_if_needed(records, ["seq"], num_partitions)

    iso_df = export_and_read(TimeEncoding.ISO, "iso", "string")
    epoch_df = export_and_read(TimeEncoding.EPOCH, "ms", "bigint")
    time_cols = [
        f"{name}_{suffix}" for suffix in ("iso", "ms") for name in TIME_COLUMNS
    ]
    return iso_df.join(epoch_df, "seq").select(
        "seq", "iso_json", "epoch_json", *time_cols
    )


def database_append_and_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Append staged quotes to a database table and read back their full date range."""
    staged = read_table(spark, folder, "staged_quotes")
    with trial_database(spark) as database:
        database.staging.append(staged)
        return pin(database.staging.read_range(*get_date_bounds(staged)))


def _read_fetch_log(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "file_fetches", "quote_lines")
