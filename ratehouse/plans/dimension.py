"""Load the currency dimension, an SCD Type 2 history of each currency code's type and symbol."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.times import date_literal
from ratehouse.operators.days import get_date_bounds
from ratehouse.operators.history import (
    EFFECTIVE_DATE_COLUMN,
    deduplicate_observations,
    classify_key_days,
    aggregate_key_days,
    merge_history,
    to_observations,
)
from ratehouse.operators.repair import enforce_one_version, repair_history
from ratehouse.operators.validity import HistorySpec, get_current_versions
from ratehouse.schemas import BACKDATED_CHANGES, NAME_COLUMNS
from ratehouse.session import pin
from ratehouse.warehouse.currencies import CURRENCY
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.merges import HistoryReport, merge_history_into

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DimensionReport(HistoryReport):
    """Dimension merge metrics, including the number of quarantined backdated changes."""

    backdated_changes: int = 0


def to_currency_observations(
    staged: DataFrame, effective_date: date | None = None
) -> DataFrame:
    """Convert staged rows to observations as of ``effective_date`` (default: the closing date)."""
    as_of_date = date_literal(effective_date) if effective_date else F.col("close_date")
    return to_observations(staged, CURRENCY, as_of_date, F.col("seq"))


def list_candidates(staged: DataFrame) -> DataFrame:
    """Return each day's distinct currencies after trimming whitespace, with their first ``seq``."""
    return deduplicate_observations(to_currency_observations(staged), CURRENCY).select(
        F.col(EFFECTIVE_DATE_COLUMN).alias("close_date"),
        "currency_code",
        *NAME_COLUMNS,
        F.col("seen").alias("first_seq"),
        "row_count",
    )


def preview_changes(staged_day: DataFrame, dimension: DataFrame) -> DataFrame:
    """Classify each currency as ``new``, ``changed``, ``unchanged`` or ``absent`` for one day."""
    incoming = aggregate_key_days(
        to_currency_observations(staged_day), CURRENCY
    ).select("currency_code", F.col("last.values").alias("new"))
    current_versions = get_current_versions(dimension, CURRENCY).select(
        "currency_code", "currency_id", F.struct(*NAME_COLUMNS).alias("old")
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "absent")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("changed")
    )
    return current_versions.join(incoming, "currency_code", "full").select(
        "currency_code",
        action.alias("action"),
        "currency_id",
        old["currency_type"].alias("old_type"),
        old["symbol"].alias("old_symbol"),
        new["currency_type"].alias("new_type"),
        new["symbol"].alias("new_symbol"),
    )


def list_changes(
    staged: DataFrame, dimension: DataFrame, effective_date: date
) -> DataFrame:
    """Return the versions that would be ``closed`` or ``opened`` by :func:`merge_day`."""
    return merge_history(
        dimension, to_currency_observations(staged, effective_date), CURRENCY
    ).changes


def classify_replays(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return how :func:`catch_up` would handle each staged currency and date, and why."""
    classified = classify_key_days(
        aggregate_key_days(to_currency_observations(staged), CURRENCY),
        dimension,
        CURRENCY,
    )
    return classified.select(
        F.col(EFFECTIVE_DATE_COLUMN).alias("close_date"),
        "currency_code",
        "last.values.*",
        "covering_id",
        "latest_start",
        "verdict",
    )


def merge_day(
    warehouse: Warehouse, staged: DataFrame, effective_date: date
) -> DimensionReport:
    """Merge a batch of staged rows in line order, all taking effect on ``effective_date``.

    Not idempotent: a batch with conflicting attributes for one code adds versions on every run,
    because only the current version is compared. Use :func:`catch_up` for an idempotent merge.
    """
    observations = to_currency_observations(staged, effective_date)
    return DimensionReport(
        **vars(merge_history_into(warehouse.dimension, observations, CURRENCY))
    )


def catch_up(
    warehouse: Warehouse, staged: DataFrame, effective_date: date | None = None
) -> DimensionReport:
    """Merge any number of staged days at once, skipping those already in the dimension.

    A change dated before its currency's latest version would rewrite history that consumers may
    have read. It is quarantined in the ``backdated_changes`` log; use :func:`rebuild` to apply it.
    """
    return merge_observations(
        warehouse, to_currency_observations(staged, effective_date)
    )


def merge_observations(
    warehouse: Warehouse, observations: DataFrame, spec: HistorySpec = CURRENCY
) -> DimensionReport:
    """Run the :func:`catch_up` merge on rows that are already converted to observations."""
    pending, backdated = split_pending_and_backdated(
        observations, warehouse.dimension.read(), spec
    )
    backdated_count = 0 if backdated.isEmpty() else backdated.count()
    if backdated_count:
        log_table = warehouse.backdated_changes
        log_table.record(backdated)
        logger.warning(
            "%d backdated changes were set aside; see %s",
            backdated_count,
            log_table.name,
        )
    report = merge_history_into(warehouse.dimension, observations, spec, pending)
    return DimensionReport(**vars(report), backdated_changes=backdated_count)


def split_pending_and_backdated(
    observations: DataFrame, dimension: DataFrame, spec: HistorySpec = CURRENCY
) -> tuple[DataFrame, DataFrame]:
    """Return each currency's days still to merge into ``dimension``, and the backdated changes.

    All deliveries for the same key and date take the verdict of the last delivery.
    """
    # Dates after the latest valid_from are new for every currency; usually that is nearly all rows.
    min_start, max_start = get_date_bounds(dimension, "valid_from")
    is_new = (
        F.col(EFFECTIVE_DATE_COLUMN) > date_literal(max_start)
        if min_start <= max_start
        else F.lit(True)
    )
    new_key_days = aggregate_key_days(observations.filter(is_new), spec)
    earlier_rows = observations.filter(~is_new)
    if earlier_rows.isEmpty():
        return new_key_days, dimension.sparkSession.createDataFrame(
            [], BACKDATED_CHANGES
        ).limit(0)
    classified = classify_key_days(
        aggregate_key_days(earlier_rows, spec), dimension, spec
    )
    if spec.deliveries:
        last_verdict = F.max_by("verdict", F.struct(*spec.deliveries))
        classified = classified.withColumn(
            "verdict",
            last_verdict.over(Window.partitionBy(*spec.keys, EFFECTIVE_DATE_COLUMN)),
        )
    unapplied = pin(classified.filter(F.col("verdict") != "skip"))
    is_backdated = F.col("verdict") == "backdated"
    backdated = unapplied.filter(is_backdated).select("*", "last.values.*")
    return (
        new_key_days.unionByName(
            unapplied.filter(~is_backdated).select(*new_key_days.columns)
        ),
        backdated.select(*BACKDATED_CHANGES.names).distinct(),
    )


def rebuild(warehouse: Warehouse, staged: DataFrame) -> None:
    """Overwrite the dimension with the history built from ``staged``, regenerating all ids."""
    empty_dimension = warehouse.dimension.read().filter(F.lit(False))
    merge_result = merge_history(
        empty_dimension, to_currency_observations(staged), CURRENCY
    )
    warehouse.dimension.replace(merge_result.history)


def repair(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Repair the stored dimension so that every quote in ``fact`` matches exactly one version.

    Existing ids are preserved. Returns the written versions, each with its ``action``.
    """
    repaired = pin(
        repair_history(warehouse.dimension.read(), fact, CURRENCY, "close_date")
    )
    enforce_one_version(fact, repaired, CURRENCY, "close_date")
    warehouse.dimension.replace(repaired)
    return repaired
