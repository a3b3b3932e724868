"""Scale the number of shuffle partitions with data volume to bound memory use per task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.ratehouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def estimate_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or ``None`` if session defaults suffice.

    By default, a shuffle has a fixed number of partitions, which adaptive query execution coalesces
    by compressed size, down to one per core. Neither limits the number of rows per task.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = ceil(row_count / rows_per_task)
    return (
        num_partitions
        if num_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_if_needed(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` if ``num_partitions`` is set.

    A subsequent join or aggregation on ``keys`` reuses this shuffle.
    """
    return df.repartition(num_partitions, *keys) if num_partitions else df
