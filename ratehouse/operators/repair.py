"""Repair an SCD Type 2 history that has gaps, overlaps, incorrect flags or missing keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.operators.constraints import ConstraintError, all_not_null
from ratehouse.operators.joins import null_safe_join
from ratehouse.operators.ranking import number_rows
from ratehouse.operators.validity import HistorySpec


def repair_history(
    history: DataFrame, references: DataFrame, spec: HistorySpec, date_col: str
) -> DataFrame:
    """Repair ``history`` so each key has one version per day from its first date in ``references``.

    Ordered by start date and id, each version ends the day before the next starts, and the last is
    open-ended and current. The first starts no later than the key's first reference. A referenced
    key missing from the history gets a placeholder version with null values. Ids, values and rows
    with a null key are unchanged. ``action`` is ``added``, ``mended`` or ``kept``.
    """
    first_references = (
        references.filter(all_not_null(spec.keys))
        .groupBy(*spec.keys)
        .agg(F.min(date_col).alias("first_use"))
    )
    repaired = _repair_validity_intervals(
        null_safe_join(history, first_references, spec.keys), spec
    )
    missing_keys = first_references.join(history, list(spec.keys), "left_anti")
    max_id = history.agg(F.zeroifnull(F.max(spec.id_column))).scalar()
    placeholders = number_rows(missing_keys, spec.keys, "number").select(
        *spec.keys,
        (F.lit(1) if spec.ids_per_key else max_id + F.col("number")).alias(
            spec.id_column
        ),
        F.col("first_use").alias("valid_from"),
        F.lit(True).alias("is_current"),
        F.lit("added").alias("action"),
    )
    return repaired.select(*history.columns, "action").unionByName(
        placeholders, allowMissingColumns=True
    )


def enforce_one_version(
    references: DataFrame, history: DataFrame, spec: HistorySpec, date_col: str
) -> None:
    """Raise :class:`ConstraintError` unless each referenced (key, date) has exactly one version."""
    end_date = F.coalesce("valid_to", F.col(date_col))
    key_conditions = [
        F.col(f"uses.{key}").eqNullSafe(F.col(f"versions.{key}")) for key in spec.keys
    ]
    nonempty_versions = history.filter(
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))
    )
    sample_violations = (
        references.select(*spec.keys, date_col)
        .distinct()
        .alias("uses")
        .join(
            nonempty_versions.alias("versions"),
            [*key_conditions, F.col(date_col).between(F.col("valid_from"), end_date)],
            "left",
        )
        .groupBy(*(f"uses.{key}" for key in spec.keys), date_col)
        .agg(F.count("valid_from").alias("versions"))
        .filter(F.col("versions") != 1)
        .take(5)
    )
    if sample_violations:
        raise ConstraintError(
            f"not just one version, as for {[row.asDict() for row in sample_violations]}"
        )


def _repair_validity_intervals(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Recompute validity intervals and current flags so that each key's versions are contiguous.

    The window runs over a key's distinct start dates rather than its rows, which bounds its size.
    """
    window = Window.partitionBy(*spec.keys).orderBy("valid_from")
    start_dates = (
        history.groupBy(*spec.keys, "valid_from")
        .agg(
            F.min(spec.id_column).alias("first_id"),
            F.max(spec.id_column).alias("last_id"),
        )
        .withColumn("next_day", F.lead("valid_from").over(window))
        .withColumn("first_id", F.first("first_id").over(window))
    )
    version_id = F.col(spec.id_column)
    start = F.col("valid_from")
    next_start = F.when(version_id == F.col("last_id"), F.col("next_day")).otherwise(
        start
    )
    expected = {
        "valid_from": F.least(
            start, F.when(version_id == F.col("first_id"), F.col("first_use"))
        ),
        "valid_to": F.date_sub(next_start, 1),
        "is_current": next_start.isNull(),
    }
    expected_struct = F.struct(*(value.alias(name) for name, value in expected.items()))
    needs_repair = all_not_null(spec.keys) & ~F.struct(*expected).eqNullSafe(
        expected_struct
    )
    return null_safe_join(history, start_dates, [*spec.keys, "valid_from"]).withColumns(
        {
            name: F.when(needs_repair, value).otherwise(F.col(name))
            for name, value in expected.items()
        }
        | {"action": F.when(needs_repair, "mended").otherwise("kept")}
    )
