"""Load the quote fact table, which has one row of rates per closing date and currency."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.times import (
    market_time,
    to_market_time,
    timestamp_literal,
    utc_now,
)
from ratehouse.operators.upsert import OnConflict
from ratehouse.schemas import FACT, PAYLOADS
from ratehouse.session import pin
from ratehouse.sources.json_records import (
    is_malformed_payload,
    contains_key,
    parse_payloads,
    explode_records,
)
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.merges import UpsertReport, upsert_into
from ratehouse.warehouse.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PayloadReport:
    """Counts of applied records, records dropped for a bad date or code, and malformed payloads."""

    applied_records: int
    dropped_records: int
    unreadable_payloads: int


def upsert_quotes(
    warehouse: Warehouse,
    staged: DataFrame,
    on_conflict: OnConflict = OnConflict.UPDATE,
    now: datetime | None = None,
    explain: bool = False,
) -> UpsertReport:
    """Upsert staged rows into the fact table in ``seq`` order, keeping unmatched existing rows.

    If the batch has no ``processed_at`` column, it defaults to ``now``; existing nulls stay null.
    """
    if "processed_at" not in staged.columns:
        processed_at = timestamp_literal(now or to_market_time(utc_now()))
        staged = staged.withColumn("processed_at", processed_at)
    report = upsert_into(warehouse.fact, staged, ["seq"], on_conflict, explain)
    if report.dropped_rows:
        logger.warning(
            "%d rows without a date or a code were dropped", report.dropped_rows
        )
    return report


def read_payloads(
    warehouse: Warehouse, payloads: DataFrame, **extra_columns: Column
) -> tuple[DataFrame, int]:
    """Parse JSON payloads once; return the valid payloads and the number of malformed ones.

    Non-blank payloads that fail to parse are quarantined in the ``unreadable_payloads`` table.
    ``extra_columns`` are computed before the raw payload text is discarded.
    """
    parsed = pin(
        parse_payloads(payloads)
        .withColumns(extra_columns)
        .withColumn("payload", F.when(is_malformed_payload(), F.col("payload")))
    )
    malformed = parsed.filter(F.col("payload").isNotNull())
    if malformed_count := malformed.count():
        log_table = warehouse.add_table(
            Table, "unreadable_payloads", PAYLOADS, keys=["payload_id"]
        )
        log_table.record(malformed)
        logger.warning(
            "%d payloads could not be read; see %s", malformed_count, log_table.name
        )
    return parsed.filter(F.col("records").isNotNull()), malformed_count


def load_payloads(warehouse: Warehouse, payloads: DataFrame) -> PayloadReport:
    """Upsert the JSON records that have a currency code and match their payload's ``run_date``.

    If a payload has no ``processed_at`` key, its records use its ``received_at`` in market time.
    """
    valid_payloads, malformed_count = read_payloads(
        warehouse, payloads, is_stamped=contains_key("processed_at")
    )
    close_date = F.col("close_date")
    processed_at = F.when(F.col("is_stamped"), F.col("processed_at"))
    order_by = ["payload_id", "record_no"]
    # Null out mismatched dates so that the upsert drops those records, as it does for null codes.
    records = explode_records(valid_payloads).withColumns(
        {
            "close_date": F.when(close_date == F.col("run_date"), close_date),
            "processed_at": processed_at.otherwise(market_time(F.col("received_at"))),
        }
    )
    report = upsert_into(
        warehouse.fact, pin(records.select(*FACT.names, *order_by)), order_by
    )
    if report.dropped_rows:
        logger.warning(
            "%d records without a code or of another day", report.dropped_rows
        )
    return PayloadReport(report.applied_rows, report.dropped_rows, malformed_count)
