"""These tests use an embedded, in-process database; no server is started."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from ratehouse import schemas
from ratehouse.cli import main
from ratehouse.sources.database import Database, trial_database
from tests.builders import (
    to_multiset,
    write_landing_file,
    make_df,
    june,
    make_staged_df,
    make_quote_line,
    make_sell_rates_df,
)


@pytest.fixture
def database(spark):
    with trial_database(spark) as temp_db:
        yield temp_db
    assert not temp_db.staging.exists()


def test_rows_round_trip_and_read_range_filters_by_date(spark, database):
    rates = ("999999999.999999", "0.000001", "0", "-1.5")
    in_range_rows = [
        (
            1,
            june(2),
            2**60,
            " a\t ",
            "é\U0001f4b1" * 20_000,
            *rates,
            datetime(2025, 3, 9, 2, 30),
        ),
        (2, june(3), None, "", *[None] * 5, datetime(2025, 11, 2, 1, 30, 0, 123456)),
        (2, june(3)),
        (2, june(3)),
    ]
    out_of_range_df = make_df(
        spark, schemas.STAGING, [(3, june(1)), (4, june(4)), (5, None)]
    )
    in_range_df = make_df(spark, schemas.STAGING, in_range_rows)
    database.staging.append(out_of_range_df)
    database.staging.append(in_range_df.select(*reversed(in_range_df.columns)))

    extracted_df = database.staging.read_range(june(2), june(3))
    assert extracted_df.dtypes == in_range_df.dtypes
    assert to_multiset(extracted_df) == to_multiset(in_range_df)
    assert database.staging.read_range(june(10), june(11)).isEmpty()


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_upload = Database.upload
    attempt_counts = iter([2, 1])

    def upload_with_task_retry(self, rows, table):
        for _ in range(next(attempt_counts)):
            original_upload(self, rows, table)

    monkeypatch.setattr(Database, "upload", upload_with_task_retry)
    staged_df = make_staged_df(spark, [(june(2), 1), (june(2), 2)])
    database.staging.append(staged_df)
    assert to_multiset(database.staging.read()) == to_multiset(staged_df)


def test_replace_rolls_back_on_duplicate_key(spark, database):
    existing_df = make_sell_rates_df(spark, [(june(2), 1, 1)])
    database.fact.append(existing_df)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.fact.replace(
            make_sell_rates_df(spark, [(june(2), 1, 2)] * 2), on=schemas.QUOTE_KEY
        )
    assert to_multiset(database.fact.read()) == to_multiset(existing_df)


def test_cli_loads_files_into_database(database, landing):
    write_landing_file(landing, june(2), 1, [make_quote_line(june(2), 1)])
    database_args = [
        f"--url={database.url}",
        f"--table-prefix={database.prefix}",
        "--text-type=CLOB",
    ]
    assert (
        main(
            [
                "database-load",
                *database_args,
                f"--landing={landing}",
                "--first=2025-06-02",
            ]
        )
        == 0
    )
    assert database.dimension.read().count() == database.fact.read().count() == 1
