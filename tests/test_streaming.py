"""Tests that streaming output matches batch regardless of order, batching, restarts or replays."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.operators.upsert import upsert
from ratehouse.reports.costs import compute_invoice_costs
from ratehouse.reports.moves import compute_daily_changes
from ratehouse.streaming.import_costs import ImportCosts
from ratehouse.streaming.job import read_parquet_stream
from ratehouse.streaming.rate_alerts import RateMoveAlerts
from ratehouse.streaming.staged_rows import CurrencyHistory, FactUpsert, LoadQuality
from tests import models_by_hand as by_hand
from tests.builders import make_arrow_table, to_multiset, list_data_files, make_df, june
from tests.random_tables import random_snapshot

TABLES = random_snapshot(Random(11))


def delete_last_commit(job):
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    commits_dir = Path(job.progress_folder) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes a new input file and runs the job until it is processed."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_batch(job, schema, rows):
        pq.write_table(
            make_arrow_table(schema, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        job.drain(read_parquet_stream(spark, str(input_dir), schema))

    return ingest_batch


@pytest.fixture
def feed_shuffled(feed):
    """Return a function that ingests shuffled rows in three runs, replaying the second batch."""

    def ingest_shuffled(job, schema, rows):
        shuffled = Random(0).sample(rows, len(rows))
        feed(job, schema, shuffled[0::3])
        feed(job, schema, shuffled[1::3])
        delete_last_commit(job)
        feed(job, schema, shuffled[2::3])

    return ingest_shuffled


def test_fact_upsert(spark, warehouse, feed_shuffled):
    target_df = make_df(spark, schemas.FACT, TABLES["closing_quotes"])
    job = FactUpsert(warehouse)
    warehouse.fact.append(target_df)
    feed_shuffled(job, schemas.STAGING, TABLES["staged_quotes"])

    staged_df = make_df(spark, schemas.STAGING, TABLES["staged_quotes"])
    expected_df = upsert(target_df, staged_df, schemas.QUOTE_KEY, ["seq"])
    assert to_multiset(warehouse.fact.read()) == to_multiset(
        expected_df, *target_df.columns
    )


def test_currency_history(warehouse, feed_shuffled):
    job = CurrencyHistory(warehouse)
    feed_shuffled(job, schemas.STAGING, TABLES["staged_quotes"])

    entries = by_hand.get_ordered_entries(row[1:5] for row in TABLES["staged_quotes"])
    versions, _ = by_hand.merge_sequentially([], entries)
    assert to_multiset(job.history.read()) == to_multiset(
        (
            code,
            sum(version[1] == code for version in versions[:currency_id]),
            *attributes,
        )
        for currency_id, code, *attributes in versions
    )


def test_load_quality(warehouse, feed_shuffled):
    job = LoadQuality(warehouse)
    feed_shuffled(job, schemas.STAGING, TABLES["staged_quotes"])

    expected = []
    for day in {row[1] for row in TABLES["staged_quotes"]}:
        rows = [row for row in TABLES["staged_quotes"] if row[1] == day]
        timestamps = [row[9] for row in rows if row[9]]
        counts = (
            sum(row[2] is None for row in rows),
            sum(None in row[5:9] for row in rows),
            sum("0" in row[5:9] for row in rows),
            sum(processed_at.date() > day for processed_at in timestamps if day),
        )
        expected.append((day, len(rows), *counts, max(timestamps, default=None)))
    assert to_multiset(job.counts.read()) == to_multiset(expected)


def test_rate_move_alerts(spark, warehouse, feed_shuffled):
    job = RateMoveAlerts(warehouse)
    feed_shuffled(job, schemas.FACT, TABLES["closing_quotes"])
    changes_df = compute_daily_changes(
        make_df(spark, schemas.FACT, TABLES["closing_quotes"])
    )
    expected_df = changes_df.filter("abs(rate_change) * 50 >= previous_rate").drop(
        "rate_change"
    )
    assert to_multiset(job.alerts()) == to_multiset(expected_df)


def test_running_job_processes_new_files_regardless_of_file_age(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LoadQuality(warehouse)
    query = job.start(
        read_parquet_stream(spark, str(input_dir), schemas.STAGING, 1),
        every="0 seconds",
    )
    try:
        for seq, mtime in enumerate([2_000_000_000, 1_000_000_000], start=1):
            pq.write_table(
                make_arrow_table(schemas.STAGING, [(seq, june(2))]), tmp_path / "next"
            )
            os.utime(tmp_path / "next", (mtime, mtime))
            (tmp_path / "next").rename(input_dir / f"{seq}.parquet")
            query.processAllAvailable()
            assert to_multiset(job.counts.read(), "row_count") == to_multiset([(seq,)])
    finally:
        query.stop()


def test_late_quote_retracts_alert_for_next_quote(warehouse, feed):
    job = RateMoveAlerts(warehouse)
    feed(job, schemas.FACT, [(june(-400), 1, None, 100)])
    feed(job, schemas.FACT, [(june(4), 1, None, 102)])
    assert to_multiset(job.alerts(), "close_date", "previous_date") == to_multiset(
        [(june(4), june(-400))]
    )
    feed(job, schemas.FACT, [(june(3), 1, None, 101)])
    assert job.alerts().isEmpty()


def test_import_costs(spark, warehouse, feed_shuffled):
    fact_df = make_df(spark, schemas.FACT, TABLES["closing_quotes"])
    warehouse.fact.append(fact_df)
    job = ImportCosts(warehouse)
    feed_shuffled(job, schemas.INVOICES, TABLES["import_invoices"])

    costs_df = compute_invoice_costs(
        make_df(spark, schemas.INVOICES, TABLES["import_invoices"]), fact_df
    )
    expected_df = costs_df.groupBy("invoice_date").agg(
        F.count("*").alias("invoices"),
        F.count_if(F.isnull("home_cost")).alias("unpriced"),
        F.zeroifnull(F.sum("home_cost")).alias("cost"),
    )
    assert to_multiset(job.totals.read()) == to_multiset(expected_df)


def test_late_quote_rewrites_only_its_own_and_next_quote_partitions(warehouse, feed):
    job = RateMoveAlerts(warehouse)
    quotes = [(june(day), 1, None, 1) for day in range(1, 10)]
    feed(job, schemas.FACT, quotes + [(june(day), 2, None, 1) for day in (1, 5, 8)])
    files_before = list_data_files(job.moves)
    feed(job, schemas.FACT, [(june(2), 2, None, 9)])
    rewritten_partitions = {
        file.parent.name for file in files_before - list_data_files(job.moves)
    }
    assert rewritten_partitions == {"close_date=2025-06-02", "close_date=2025-06-05"}


def test_skips_history_write_when_no_version_changes(warehouse, feed):
    job = CurrencyHistory(warehouse)
    feed(job, schemas.STAGING, [(1, june(2), 10, "A", "AAA")])
    files_before = list_data_files(job.history)
    feed(
        job,
        schemas.STAGING,
        [(2, june(3), 10, "A", "AAA"), (3, june(2), 10, "A", "AAA")],
    )
    assert list_data_files(job.history) == files_before


def test_import_costs_prunes_unrelated_partitions_and_uses_corrected_rates(
    spark, warehouse, feed
):
    def ingest_invoice(invoice_id, day):
        feed(job, schemas.INVOICES, [(invoice_id, 1, 10, june(day), None, 1, 100)])

    warehouse.fact.append(
        make_df(spark, schemas.FACT, [(june(1), 10, None, 2), (june(9), 10, None, 7)])
    )
    job = ImportCosts(warehouse)
    ingest_invoice(1, 3)
    for file in list_data_files(warehouse.fact):
        # Deliberately corrupt the files so that any scan of these partitions fails.
        file.write_bytes(b"x" * file.stat().st_size)
    ingest_invoice(2, 5)
    warehouse.fact.append(make_df(spark, schemas.FACT, [(june(4), 10, None, 3)]))
    ingest_invoice(3, 5)
    assert to_multiset(job.totals.read()) == to_multiset(
        [(june(3), 1, 0, 200), (june(5), 2, 0, 500)]
    )
