"""Load entry points. Each is idempotent, so an interrupted run can be retried."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.times import (
    date_literal,
    to_market_time,
    utc_now,
    in_date_range,
)
from ratehouse.operators.constraints import all_not_null
from ratehouse.plans.dimension import DimensionReport, catch_up, merge_day
from ratehouse.plans.fact import upsert_quotes
from ratehouse.plans.staging import (
    StagingReport,
    refuse_if_rejected,
    stage_checked_files,
    stage_files,
)
from ratehouse.quality.views import publish_validation_views
from ratehouse.schemas import DAILY_RUNS, QUOTE_KEY
from ratehouse.session import run_concurrently
from ratehouse.sources.file_checks import CheckedFiles, check_files
from ratehouse.sources.landing import read_lines
from ratehouse.warehouse.layout import STAGING_SCHEMA, Warehouse
from ratehouse.warehouse.merges import UpsertReport
from ratehouse.warehouse.tables import DatePartitionedTable

logger = logging.getLogger(__name__)

Merge = Callable[[Warehouse, DataFrame], DimensionReport]


@dataclass(frozen=True)
class LoadReport:
    """Row counts for each stage of a load; all zero for a stage that processed nothing."""

    staging: StagingReport = StagingReport()
    dimension: DimensionReport = DimensionReport()
    fact: UpsertReport = UpsertReport()


def load_day(
    warehouse: Warehouse,
    landing_dir: str,
    run_date: date,
    clock: Callable[[], datetime] = utc_now,
) -> LoadReport:
    """Load the file for ``run_date`` into staging, then into the dimension and fact tables.

    A missing or empty file is skipped, and an invalid value fails the run before any write. Rows
    are timestamped with ``clock`` in the market time zone, and currency changes take effect on
    that date rather than on the closing date. A second run for the same file is a retry: it
    reuses the first run's effective date, even after midnight, and adds no duplicate versions.
    """
    if not run_date:
        raise ValueError("a daily load needs its run date")
    now = to_market_time(clock())
    warehouse.create()
    files = check_files(read_lines(warehouse.spark, landing_dir, run_date, run_date))
    refuse_if_rejected(files)
    merge_fn = _prepare_daily_merge(warehouse, files, run_date, now.date())

    staging_report = stage_checked_files(warehouse, files, now)
    if not staging_report.days:
        logger.warning("there are no quotes to load for %s", run_date)
        return LoadReport(staging_report)
    return _load_dimension_and_fact(
        warehouse,
        warehouse.staging.read_days(staging_report.days),
        staging_report,
        merge_fn,
    )


def load_range(
    warehouse: Warehouse, landing_dir: str, start_date: date, end_date: date
) -> LoadReport:
    """Load all files in the date range into staging, then into the dimension and fact tables.

    Rejected files are reported and do not block the other days. Currency changes take effect
    on their closing date. The validation views are published at the end.
    """
    warehouse.create()
    staging_report = stage_files(warehouse, landing_dir, start_date, end_date)
    report = _load_dimension_and_fact(
        warehouse, warehouse.staging.read_days(staging_report.days), staging_report
    )
    publish_validation_views(warehouse)
    return report


def load_staged(warehouse: Warehouse, start_date: date, end_date: date) -> LoadReport:
    """Load staged rows from ``start_date`` to ``end_date`` into the dimension and fact tables.

    Rows with a null code or date cannot be loaded and are quarantined in the ``keyless_rows`` log.
    """
    warehouse.create()
    in_range = in_date_range("close_date", start_date, end_date)
    staged = warehouse.staging.read().filter(in_range | F.col("close_date").isNull())
    report = _load_dimension_and_fact(warehouse, staged, StagingReport())
    if report.fact.dropped_rows:
        warehouse.keyless_rows.record(staged.filter(~all_not_null(QUOTE_KEY)))
    return report


def _prepare_daily_merge(
    warehouse: Warehouse, files: CheckedFiles, run_date: date, today: date
) -> Merge:
    """Choose the merge for the day's latest accepted file; save its effective date before loading."""
    is_accepted = F.col("verdict") == "accepted"
    (fetch_id,) = files.verdicts.filter(is_accepted).agg(F.max("fetch_id")).first()
    is_this_file = F.col("fetch_id") == F.lit(fetch_id)
    runs_table = warehouse.add_table(
        DatePartitionedTable,
        "daily_runs",
        DAILY_RUNS,
        area=STAGING_SCHEMA,
        day="run_date",
    )
    if first_run := runs_table.read_days([run_date]).filter(is_this_file).first():
        return partial(catch_up, effective_date=first_run.effective_date)
    if (
        not warehouse.file_log.read_days([run_date])
        .filter(is_this_file & is_accepted)
        .isEmpty()
    ):
        # Already ingested by a range or streaming load; both use close_date as the effective date.
        return catch_up
    current_run = files.verdicts.filter(is_this_file).withColumn(
        "effective_date", date_literal(today)
    )
    runs_table.append(current_run.select(*DAILY_RUNS.names))
    return partial(merge_day, effective_date=today)


def _load_dimension_and_fact(
    warehouse: Warehouse,
    staged: DataFrame,
    staging_report: StagingReport,
    merge_fn: Merge = catch_up,
) -> LoadReport:
    """Load the dimension and fact tables concurrently, since neither depends on the other."""
    tasks = (
        partial(load_fn, warehouse, staged) for load_fn in (merge_fn, upsert_quotes)
    )
    report = LoadReport(staging_report, *run_concurrently(warehouse.spark, tasks))
    logger.info("loaded: %s", report)
    return report
