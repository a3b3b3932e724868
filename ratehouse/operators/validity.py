"""Point-in-time lookups and integrity checks for SCD Type 2 history tables.

A history table has ``valid_from``, an inclusive ``valid_to`` (null for open versions), and
``is_current``. Nothing here assumes that it is free of gaps, overlaps or incorrect flags.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.joins import null_safe_join
from ratehouse.operators.upsert import deduplicate_by_key


@dataclass(frozen=True)
class HistorySpec:
    """Column configuration for an SCD Type 2 history table.

    ``id_column`` is a table-wide surrogate key or, with ``ids_per_key``, a version number that
    starts at 1 for each key. If a day's observations arrive in several deliveries that must be
    merged sequentially, ``deliveries`` lists the columns that order them.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    id_column: str
    ids_per_key: bool = False
    deliveries: tuple[str, ...] = ()

    @property
    def version_columns(self) -> tuple[str, ...]:
        """All non-key columns, with the id column first."""
        return (self.id_column, *self.tracked, "valid_from", "valid_to", "is_current")

    def only(self, *columns: str) -> Self:
        """Return a copy of this spec with the tracked columns restricted to ``columns``."""
        return replace(
            self, tracked=tuple(name for name in self.tracked if name in columns)
        )


def get_current_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key's current version, taking the highest id if several are flagged current."""
    current_versions = history.filter(F.col("is_current") & all_not_null(spec.keys))
    return deduplicate_by_key(current_versions, spec.keys, [spec.id_column]).drop(
        "row_count"
    )


def build_validity_intervals(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build non-overlapping date intervals per key, each with its effective ``version`` struct.

    An interval runs from ``first_day`` to ``last_day`` (null if open-ended). Where versions
    overlap, the highest id takes precedence. Versions with the same dates are deduplicated first,
    so a key's rows in a single task are bounded by its distinct date ranges, not its version count.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    date_ranges = (
        history.filter(all_not_null(spec.keys) & (end.isNull() | (end >= start)))
        .groupBy(*spec.keys, start, end)
        .agg(F.max(F.struct(*spec.version_columns)).alias("version"))
    )
    # The effective version can only change on a start date or on the day after an end date.
    key_window = Window.partitionBy(*spec.keys)
    boundary_dates = F.array_union(
        F.collect_set(start).over(key_window),
        F.collect_set(F.date_add(end, 1)).over(key_window),
    )
    covered_dates = F.filter(
        "turning_days", lambda day: (day >= start) & (end.isNull() | (day <= end))
    )
    effective_versions = (
        date_ranges.withColumn("turning_days", boundary_dates)
        .select(*spec.keys, "version", F.explode(covered_dates).alias("first_day"))
        .groupBy(*spec.keys, "first_day")
        .agg(F.max("version").alias("version"))
    )
    day_before_next = F.date_sub(
        F.lead("first_day").over(key_window.orderBy("first_day")), 1
    )
    return effective_versions.withColumn(
        "last_day", F.least("version.valid_to", day_before_next)
    )


def with_version(
    df: DataFrame, history: DataFrame, spec: HistorySpec, date_column: str
) -> DataFrame:
    """Add a ``version`` struct with the key's version as of ``date_column``, or null if none.

    The left join is against non-overlapping intervals, so it never drops or duplicates rows.
    """
    aliases = {key: f"_version_{key}" for key in spec.keys}
    intervals = build_validity_intervals(history, spec).withColumnsRenamed(
        {**aliases, "first_day": "_first_day", "last_day": "_last_day"}
    )
    join_conditions = [
        *(F.col(key) == F.col(alias) for key, alias in aliases.items()),
        F.col(date_column) >= F.col("_first_day"),
        F.col("_last_day").isNull() | (F.col(date_column) <= F.col("_last_day")),
    ]
    return df.join(intervals, join_conditions, "left").select(*df.columns, "version")


def find_history_issues(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per version and ``issue``; the result is empty for a valid history.

    The issues are ``null_code``, ``flag_mismatch``, ``several_current``, ``no_current`` (reported
    on the key's last version), and an ``overlap`` with or a ``gap`` before the next version,
    ordered by start date and id. Windows run over a key's distinct start dates, not all its rows.
    """
    has_key = all_not_null(spec.keys)
    key_window = Window.partitionBy(*spec.keys)
    start_dates = (
        history.filter(has_key)
        .groupBy(*spec.keys, "valid_from")
        .agg(
            F.max(spec.id_column).alias("last_id"),
            F.count_if("is_current").alias("currents"),
        )
        .withColumn(
            "next_day", F.lead("valid_from").over(key_window.orderBy("valid_from"))
        )
        .withColumn("currents", F.sum("currents").over(key_window))
    )
    end = F.col("valid_to")
    is_current = F.col("is_current")
    is_last_of_day = F.col(spec.id_column) == F.col("last_id")
    next_start = F.when(is_last_of_day, F.col("next_day")).otherwise(
        F.col("valid_from")
    )
    checks = {
        "flag_mismatch": ~is_current.eqNullSafe(end.isNull()),
        "several_current": is_current & (F.col("currents") > 1),
        "no_current": next_start.isNull() & (F.col("currents") == 0),
        "overlap": next_start.isNotNull() & (end.isNull() | (end >= next_start)),
        "gap": F.datediff(next_start, end) > 1,
    }
    issues = F.array(
        F.when(~has_key, "null_code"),
        *(F.when(has_key & failed, issue) for issue, failed in checks.items()),
    )
    return (
        null_safe_join(history, start_dates, [*spec.keys, "valid_from"])
        .select(spec.id_column, F.explode(issues).alias("issue"), *spec.keys)
        .filter(F.col("issue").isNotNull())
    )
