"""Upserts and SCD Type 2 merges into warehouse tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.times import in_dates
from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.history import (
    EFFECTIVE_DATE_COLUMN,
    deduplicate_observations,
    merge_history,
    revise_history,
)
from ratehouse.operators.joins import broadcast_if_small
from ratehouse.operators.spreading import estimate_partition_count
from ratehouse.operators.upsert import OnConflict, upsert
from ratehouse.operators.validity import HistorySpec
from ratehouse.session import pin
from ratehouse.warehouse.tables import DatePartitionedTable, VersionedTable


@dataclass(frozen=True)
class UpsertReport:
    """Counts of the batch rows that were applied and those dropped for having a null key.

    When requested, ``explained`` holds the full table after the upsert, with the ``action`` and
    ``ignored_rows`` columns from :func:`ratehouse.operators.upsert.upsert`.
    """

    applied_rows: int = 0
    dropped_rows: int = 0
    explained: DataFrame | None = field(default=None, compare=False, repr=False)


@dataclass(frozen=True)
class HistoryReport:
    """Counts of the new versions opened and the existing versions closed by a merge.

    ``ids()`` returns the surrogate key that was matched or generated for each applied entry.
    """

    opened_versions: int = 0
    closed_versions: int = 0
    ids: Callable[[], DataFrame] | None = field(
        default=None, compare=False, repr=False, kw_only=True
    )


def upsert_into(
    table: DatePartitionedTable | VersionedTable,
    batch_df: DataFrame,
    order_by: Sequence[str],
    on_conflict: OnConflict = OnConflict.UPDATE,
    explain: bool = False,
) -> UpsertReport:
    """Upsert ``batch_df`` on the table's keys, computing the merge once.

    For a date-partitioned table, only the partitions in the batch are overwritten. If conflicts
    are ignored, new rows are appended instead.
    """
    has_key = all_not_null(table.keys)
    is_partitioned = isinstance(table, DatePartitionedTable)
    count_exprs = [F.count_if(has_key), F.count_if(~has_key)]
    if is_partitioned:
        table.recover()
        dates_expr = F.collect_set(F.when(has_key, F.col(table.day)))
        applied_count, dropped_count, batch_dates = batch_df.agg(
            *count_exprs, dates_expr
        ).first()
        is_affected = in_dates(table.day, batch_dates)
    else:
        applied_count, dropped_count = batch_df.agg(*count_exprs).first()
        is_affected = F.lit(True)
    existing_df = table.read().filter(is_affected)
    num_partitions = estimate_partition_count(
        table.spark, existing_df.count() + applied_count
    )
    merged_df = upsert(
        existing_df, batch_df, table.keys, order_by, on_conflict, num_partitions
    )
    if explain:
        merged_df = pin(merged_df)
    if applied_count and is_partitioned and on_conflict == OnConflict.IGNORE:
        table.append(
            merged_df.filter(F.col("action") == "inserted").select(*table.schema.names)
        )
    elif applied_count:
        table.replace(merged_df)
    if not explain:
        return UpsertReport(applied_count, dropped_count)
    unaffected_df = (
        table.read()
        .filter(~is_affected)
        .withColumns({"action": F.lit("kept"), "ignored_rows": F.lit(0)})
    )
    return UpsertReport(
        applied_count, dropped_count, unaffected_df.unionByName(merged_df)
    )


def merge_history_into(
    table: VersionedTable,
    observations_df: DataFrame,
    spec: HistorySpec,
    dates_df: DataFrame | None = None,
) -> HistoryReport:
    """Merge ``observations_df`` into an SCD Type 2 table, skipping the write if nothing changes."""
    result = merge_history(table.read(), observations_df, spec, dates_df)
    versions_df = pin(result.versions)
    count_exprs = (
        F.count_if(F.col("change") == change) for change in ("opened", "closed")
    )
    opened_count, closed_count = versions_df.agg(*count_exprs).first()
    if opened_count or closed_count:
        table.replace(versions_df)
    return HistoryReport(opened_count, closed_count, ids=result.resolve)


def revise_history_in(
    table: VersionedTable,
    entries_table: DatePartitionedTable,
    observations_df: DataFrame,
    spec: HistorySpec,
) -> None:
    """Append possibly late-arriving observations to ``entries_table`` and update the history.

    Each key is replayed from its earliest date in the batch, so an in-order batch reads no older
    partitions. The history table is not rewritten if nothing changes.
    """
    affected_keys_df = observations_df.groupBy(*spec.keys).agg(
        F.min(EFFECTIVE_DATE_COLUMN).alias("since")
    )
    key_count, min_date = affected_keys_df.agg(F.count("*"), F.min("since")).first()
    if not key_count:
        return
    # Rerunning a batch appends duplicate entries, which the merge deduplicates.
    entries_table.append(
        deduplicate_observations(observations_df, spec).select(
            *entries_table.schema.names
        )
    )
    existing_df = table.read()
    recent_df = entries_table.read_range(min_date, date.max)
    revised_df = pin(
        revise_history(
            existing_df,
            recent_df,
            broadcast_if_small(affected_keys_df, key_count),
            spec,
        )
    )
    if not revised_df.exceptAll(existing_df).isEmpty():
        table.replace(revised_df)
