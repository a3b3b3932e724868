"""Download daily files in parallel by distributing the requests across executors."""

from collections.abc import Iterator
from itertools import islice
from time import sleep

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ratehouse.functions.text import is_blank
from ratehouse.functions.times import day_file_name
from ratehouse.operators.upsert import deduplicate_by_key
from ratehouse.schemas import table_schema
from ratehouse.session import pin
from ratehouse.sources import transport
from ratehouse.sources.fetch_log import was_delivered, was_missing
from ratehouse.sources.landing import land_files

# Pickle the transport module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(transport)

_EVENT_SCHEMA = table_schema(
    run_date=DateType(),
    attempt=IntegerType(),
    fetch_id=LongType(),
    line_no=LongType(),
    line=StringType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
)
_EVENTS_PER_BATCH = 10_000


def request_daily_files(
    dates: DataFrame, publisher: transport.Publisher
) -> tuple[DataFrame, DataFrame]:
    """Request the file for each distinct ``run_date``; return the attempts and the lines received.

    Each date is retried until its file or a 404 arrives, up to the retry limit. Each attempt is one
    job over all pending dates, so they share a single retry delay that does not block executors.
    """
    is_line = F.col("line_no").isNotNull()
    needs_retry = ~is_line & ~(was_delivered() | was_missing()).eqNullSafe(True)
    events = latest = _request_once(dates, publisher, 1)
    for attempt in range(2, publisher.retries + 2):
        if latest.where(needs_retry).isEmpty():
            break
        sleep(publisher.retry_pause_seconds)
        latest = _request_once(latest.where(needs_retry), publisher, attempt)
        events = events.unionByName(latest)
    return (
        events.where(~is_line).drop("line_no", "line"),
        events.where(is_line).drop("fetched_at", "http_status"),
    )


def _request_once(
    dates: DataFrame, publisher: transport.Publisher, attempt: int
) -> DataFrame:
    """Request each file once, materializing responses to avoid refetching after executor loss."""
    arrow_schema = to_arrow_schema(_EVENT_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (row for batch in batches for row in batch.to_pylist())
        events = (
            event
            for row in requests
            for event in publisher.request(**row, attempt=attempt)
        )
        while chunk := list(islice(events, _EVENTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    run_date = F.col("run_date")
    return pin(
        dates.select(run_date.alias("day"), day_file_name(run_date).alias("file_name"))
        .repartition(dates.sparkSession.sparkContext.defaultParallelism, "day")
        .distinct()
        .mapInArrow(fetch_partition, _EVENT_SCHEMA)
    )


def fetch_files(
    dates: DataFrame, publisher: transport.Publisher, landing_dir: str
) -> DataFrame:
    """Download each ``run_date``'s file into ``landing_dir`` and return one ``outcome`` per date.

    Only ``fetched`` files are written. Dates that are ``missing`` (404), ``empty`` (whitespace
    only) or ``failed`` (retries exhausted) are skipped without affecting other dates.
    """
    attempts, lines = request_daily_files(dates, publisher)
    attempt_key = ["run_date", "attempt"]
    line_counts = lines.groupBy(attempt_key).agg(
        F.count_if(~is_blank("line")).alias("line_count")
    )
    outcome = (
        F.when(was_delivered() & (F.col("line_count") > 0), "fetched")
        .when(was_delivered(), "empty")
        .when(was_missing(), "missing")
        .otherwise("failed")
    )
    last_attempts = deduplicate_by_key(attempts, ["run_date"], ["attempt"])
    results = pin(
        dates.select("run_date")
        .distinct()
        .join(last_attempts, "run_date", "left")
        .join(line_counts, attempt_key, "left")
        .withColumn("outcome", outcome)
    )
    is_fetched = F.col("outcome") == "fetched"
    fetched = results.where(is_fetched)
    # Safe to broadcast: one row per date.
    land_files(
        fetched, lines.join(F.broadcast(fetched), attempt_key, "left_semi"), landing_dir
    )
    return results.select(
        "run_date",
        day_file_name(F.col("run_date")).alias("file_name"),
        F.zeroifnull("attempt").alias("attempts"),
        "fetch_id",
        "outcome",
        F.when(is_fetched, F.col("line_count")).otherwise(0).alias("line_count"),
    )
