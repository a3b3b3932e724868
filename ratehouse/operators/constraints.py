"""Primary-key and not-null checks, which Parquet tables do not enforce by themselves."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.operators.spreading import (
    repartition_if_needed,
    estimate_partition_count,
)


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a key or not-null constraint."""


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when none of ``columns`` is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))


def find_key_violations(
    df: DataFrame,
    keys: Sequence[str],
    required: Sequence[str] = (),
    compared: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Return one row per key that violates the primary key on ``keys`` or a not-null constraint.

    ``violation`` is the first of ``null_key``, ``duplicate_key`` and ``missing_value`` (a null in
    a ``required`` column) that applies. ``distinct_values`` counts the distinct combinations of
    the ``compared`` columns, so 1 means that duplicates match. If a ``position`` column is given,
    ``first_position`` and ``last_position`` locate the rows.
    """
    row_position = F.col(position) if position else F.lit(None).cast("bigint")
    key_stats = df.groupBy(*keys, *compared).agg(
        F.count("*").alias("row_count"),
        F.lit(1).cast("bigint").alias("distinct_values"),
        F.bool_and(all_not_null(required)).alias("complete"),
        F.min(row_position).alias("first_position"),
        F.max(row_position).alias("last_position"),
    )
    if compared:
        key_stats = key_stats.groupBy(*keys).agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.bool_and("complete").alias("complete"),
            F.min("first_position").alias("first_position"),
            F.max("last_position").alias("last_position"),
        )
    violation = (
        F.when(~all_not_null(keys), "null_key")
        .when(F.col("row_count") > 1, "duplicate_key")
        .when(~F.col("complete"), "missing_value")
    )
    stat_cols = ("row_count", "distinct_values", "first_position", "last_position")
    classified = key_stats.select(*keys, violation.alias("violation"), *stat_cols)
    return classified.filter(F.col("violation").isNotNull())


def enforce_keys(
    df: DataFrame, keys: Sequence[str], required: Sequence[str] = ()
) -> None:
    """Raise :class:`ConstraintError` with up to five examples if any constraint is violated."""
    partitioned_df = repartition_if_needed(
        df, keys, estimate_partition_count(df.sparkSession, df.count())
    )
    violations = find_key_violations(partitioned_df, keys, required).select(
        *keys, "violation"
    )
    sample_violations = violations.orderBy(*keys).take(5)
    if sample_violations:
        raise ConstraintError(
            f"broken keys, such as {[row.asDict() for row in sample_violations]}"
        )
