"""Joins of a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is at most ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys`` using null-safe equality.

    Adaptive query execution splits a skewed key only if both sides are shuffled right before the
    join. A plain join would reuse the partitioning of a ``table`` just grouped by ``keys``, which
    disables skew handling. The null-safe comparison hashes differently, so it stays enabled.
    """
    aliases = {key: unused_column_name(rows, f"lookup_{key}") for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def as_of_join(
    rows: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    series_date_col: str,
    as_of_dates: Mapping[str, Column],
) -> DataFrame:
    """Join each row to its key's values in the daily ``series`` as of one or more dates.

    ``series`` must have at most one row per key and ``series_date_col``. ``as_of_dates`` maps the
    name of each new struct column to its lookup date. Each struct field is the latest non-null
    value of a series column on or before that date, with no lookback limit. Values that must come
    from the same day belong in one struct column. No rows are dropped or duplicated.

    Only the distinct (key, date) lookups are sorted with the series, so each key's window is
    bounded by the number of dates regardless of its row count.
    """
    value_cols = [
        name for name in series.columns if name not in (*keys, series_date_col)
    ]
    lookup_keys = (
        rows.select(*keys, F.explode(F.array(*as_of_dates.values())).alias("_day"))
        .dropna()
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    series_points = series.select(
        *keys,
        F.col(series_date_col).alias("_day"),
        F.lit(False).alias("_asked"),
        *value_cols,
    ).dropna(subset=[*keys, "_day"])
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_day", "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_values = [
        F.last(name, ignorenulls=True).over(running_window).alias(name)
        for name in value_cols
    ]
    lookup_results = (
        series_points.unionByName(lookup_keys, allowMissingColumns=True)
        .select(*keys, "_day", "_asked", F.struct(*latest_values).alias("_answer"))
        .filter("_asked")
        .drop("_asked")
    )
    for name, as_of_date in as_of_dates.items():
        joined = null_safe_join(
            rows.withColumn("_day", as_of_date), lookup_results, [*keys, "_day"]
        )
        rows = joined.withColumnRenamed("_answer", name).drop("_day")
    return rows
