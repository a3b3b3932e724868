from contextlib import suppress
from datetime import UTC, datetime

import pytest

from ratehouse import schemas
from ratehouse.plans.dimension import DimensionReport
from ratehouse.plans.loads import LoadReport, load_day, load_range, load_staged
from ratehouse.warehouse.layout import make_scratch_warehouse
from ratehouse.warehouse.merges import UpsertReport
from tests.builders import (
    to_multiset,
    write_landing_file,
    make_df,
    june,
    make_staged_df,
    make_quote_line,
)


def collect_tables(warehouse):
    names = (
        "staging",
        "dimension",
        "fact",
        "file_log",
        "quarantine",
        "backdated_changes",
    )
    return {name: to_multiset(getattr(warehouse, name).read()) for name in names}


def fail_on_write(table):
    """Return a copy of the table whose `replace` raises InterruptedError instead of writing."""

    class FailingTable(type(table)):
        def replace(self, df):
            raise InterruptedError

    return FailingTable(**vars(table))


def late_evening():
    """Return a timestamp that falls on June 4 in UTC but June 3 in the market time zone."""
    return datetime(2025, 6, 4, 1, 30, 0, 900000, tzinfo=UTC)


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """Write synthetic landing files and return their directory.

    Covers a symbol change, two symbols for a currency in one day, a redelivery and a malformed file.
    """
    landing_dir = tmp_path_factory.mktemp("week")
    write_landing_file(
        landing_dir,
        june(2),
        1,
        [make_quote_line(june(2), 1), make_quote_line(june(2), 2)],
    )
    write_landing_file(landing_dir, june(3), 2, [make_quote_line(june(3), 9)])
    write_landing_file(
        landing_dir,
        june(3),
        3,
        [make_quote_line(june(3), 1, "B"), make_quote_line(june(3), 1, "C", "2,0")],
    )
    write_landing_file(
        landing_dir,
        june(4),
        4,
        [make_quote_line(june(4), 1), make_quote_line(june(4), 2, rate="n/d")],
    )
    write_landing_file(
        landing_dir,
        june(5),
        5,
        [make_quote_line(june(2), 7), make_quote_line(june(5), 2, rate="0")],
    )
    return str(landing_dir)


@pytest.fixture(scope="module")
def loaded_week(spark, week):
    warehouse = make_scratch_warehouse(spark)
    return warehouse, load_range(warehouse, week, june(1), june(7))


@pytest.mark.parametrize("unwritten", ["staging", "dimension", "fact", None])
def test_rerun_completes_interrupted_load(warehouse, week, loaded_week, unwritten):
    with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
        if unwritten:
            patch.setattr(
                warehouse, unwritten, fail_on_write(getattr(warehouse, unwritten))
            )
        load_range(warehouse, week, june(1), june(7))
    assert not collect_tables(warehouse).get(unwritten)
    load_range(warehouse, week, june(1), june(7))
    assert collect_tables(warehouse) == collect_tables(loaded_week[0])


def test_incremental_load_matches_full_load(spark, warehouse, week, loaded_week):
    load_range(warehouse, week, june(1), june(2))
    load_range(warehouse, week, june(3), june(7))
    assert collect_tables(warehouse) == collect_tables(loaded_week[0])


def test_retry_after_midnight_adds_no_dimension_version(warehouse, week):
    first_report = load_day(
        warehouse, week, june(3), lambda: datetime(2025, 6, 4, 2, 58, tzinfo=UTC)
    )
    assert to_multiset(
        first_report.dimension.ids(), "symbol", "currency_id"
    ) == to_multiset([("B", 1), ("C", 2)])
    rows_before_retry = to_multiset(warehouse.dimension.read())
    load_day(warehouse, week, june(3), lambda: datetime(2025, 6, 4, 3, 3, tzinfo=UTC))
    assert to_multiset(warehouse.dimension.read()) == rows_before_retry


def test_skips_missing_landing_directory(warehouse, tmp_path):
    assert load_day(warehouse, str(tmp_path / "not yet"), june(2)) == LoadReport()


def test_backdated_dimension_change_does_not_block_fact_upsert(spark, warehouse):
    dimension_df = make_df(
        spark, schemas.DIMENSION, [(1, 10, "A", "NEW", june(5), None, True)]
    )
    rows = [
        (june(2), 10, "A", "OLD"),
        (june(2), None),
        (None, 10),
        (june(9), 10, "A", "LATER"),
    ]
    warehouse.dimension.append(dimension_df)
    warehouse.staging.append(make_staged_df(spark, rows))

    for _ in range(2):
        report = load_staged(warehouse, june(1), june(3))
        assert (report.dimension, report.fact) == (
            DimensionReport(0, 0, 1),
            UpsertReport(1, 2),
        )
    assert to_multiset(warehouse.dimension.read()) == to_multiset(dimension_df)
    assert to_multiset(warehouse.fact.read(), *schemas.QUOTE_KEY) == to_multiset(
        [(june(2), 10)]
    )
    assert to_multiset(warehouse.keyless_rows.read(), "seq") == to_multiset(
        [(2,), (3,)]
    )
