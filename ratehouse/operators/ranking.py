"""Consecutive row numbers and exact medians, without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.operators.joins import null_safe_join
from ratehouse.session import pin


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers by ``order_cols`` as ``output_col``, globally or ``within`` groups.

    The rows are globally sorted and materialized, which fixes each row's position in its
    partition. The row number is that position plus the sizes of all preceding partitions. Ties in
    ``order_cols`` are broken arbitrarily.
    """
    sorted_df = pin(
        df.orderBy(*within, *order_cols).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_slot": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per partition, which bounds both the window and the broadcast.
    partition_sizes = sorted_df.groupBy("_partition").agg(
        F.count("*").alias("size"), F.min("_slot").alias("first_slot")
    )
    rows_before = F.sum("size").over(Window.orderBy("_partition")) - F.col("size")
    offsets = partition_sizes.select(
        "_partition", (rows_before - F.col("first_slot") + 1).alias("_shift")
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_partition").select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(output_col)
    )
    if not within:
        return numbered
    group_starts = numbered.groupBy(*within).agg(F.min(output_col).alias("_start"))
    group_row_number = F.col(output_col) - F.col("_start") + 1
    return (
        null_safe_join(numbered, group_starts, within)
        .withColumn(output_col, group_row_number)
        .drop("_start")
    )


def with_daily_median(
    df: DataFrame,
    date_col: str,
    value_col: str,
    row_key: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the exact daily median of ``value_col``, which must be non-null, as ``output_col``.

    Spark's ``median`` holds a whole group in one task's memory. This selects the one or two middle
    rows from a distributed sort instead. ``row_key`` breaks ties within a day, so that even equal
    values are distributed across tasks.
    """
    ranked = number_rows(df, [date_col, value_col, *row_key], "_rank")
    # Both broadcast tables have one row per day.
    rank_sums = ranked.groupBy(date_col).agg(
        (F.min("_rank") + F.max("_rank")).alias("_twice_middle")
    )
    medians = (
        null_safe_join(ranked, F.broadcast(rank_sums), [date_col])
        .filter(F.abs(2 * F.col("_rank") - F.col("_twice_middle")) <= 1)
        .groupBy(date_col)
        .agg(F.avg(value_col).alias(output_col))
    )
    return null_safe_join(ranked, F.broadcast(medians), [date_col]).drop("_rank")
