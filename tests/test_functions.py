from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from ratehouse.functions import rates, text, times
from tests.builders import to_multiset, make_df, june, make_sell_rates_df

# A wall-clock time that does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    """Return a helper that applies a column function to inputs and returns ``{input: result}``."""
    configure({"spark.sql.ansi.enabled": request.param})

    def apply(function, cases, data_type="string"):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        return dict(
            to_multiset(input_df.withColumn("result", function(F.col("value")))).keys()
        )

    return apply


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(evaluate):
    cases = {
        "\t\u00a0 A B\u2003\n": "A B",
        "\u3000": "",
        "\u200bA": "\u200bA",
        None: None,
    }
    assert evaluate(text.strip, cases) == cases


def test_day_first_date(evaluate):
    cases = {
        **dict.fromkeys(["03/06/2025", "3/6/2025", " 2025-06-03\t"], june(3)),
        "29/02/2024": date(2024, 2, 29),
        **dict.fromkeys(
            ["06/23/2025", "29/02/2025", "3/6/25", "2025-6-3", "01/01/0000", ""]
        ),
        "2025-06-03T00": None,
    }
    assert evaluate(times.day_first_date, cases) == cases


def test_epoch_or_iso_timestamp(evaluate):
    cases = {
        **dict.fromkeys(
            ["1750636800000", "1.7506368e12", "2025-06-23T00:00:00.000", "2025-06-23"],
            datetime(2025, 6, 23),
        ),
        "2025-03-09T02:30:00": DST_GAP_TIMESTAMP,
        "1741487400000": DST_GAP_TIMESTAMP,
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999000),
        **dict.fromkeys(
            ["2025-06-23T00:00:00Z", "2025-02-30", "1.5", "9" * 18, "pending", None]
        ),
    }
    assert evaluate(times.epoch_or_iso_timestamp, cases) == cases


def test_to_epoch_millis_truncates_microseconds(evaluate):
    cases = {
        DST_GAP_TIMESTAMP.replace(microsecond=1999): 1741487400001,
        datetime(1969, 12, 31, 23, 59, 59, 999500): -1,
        datetime.max: 253402300799999,
        None: None,
    }
    assert evaluate(times.to_epoch_millis, cases, "timestamp_ntz") == cases


def test_market_time_matches_between_spark_and_python(evaluate):
    cases = {
        datetime(2025, 6, 24, 1, 30, 0, 999999): datetime(2025, 6, 23, 22, 30),
        datetime(2025, 3, 9, 5, 30): DST_GAP_TIMESTAMP,
        datetime(2018, 1, 1, 12): datetime(2018, 1, 1, 10),
    }
    assert evaluate(times.market_time, cases, "timestamp_ntz") == cases
    for instant, expected in cases.items():
        assert times.to_market_time(instant) == expected
        assert times.to_market_time(instant.replace(tzinfo=UTC)) == expected


def test_converts_between_file_names_and_dates(evaluate):
    assert evaluate(times.day_file_name, [june(3)], "date") == {june(3): "20250603.csv"}
    cases = {"20250603.csv": june(3), "20251340.csv": None}
    assert evaluate(times.day_of_file, cases) == cases


def test_centered_rolling_median_ignores_spike_and_tracks_level_shift(spark):
    series = [1, 1, 1, 100, 1, 1, 1, 1, 50, 50, 50, 50, 50]
    fact = make_sell_rates_df(
        spark, [(june(day), 1, rate) for day, rate in enumerate(series)]
    )
    medians = fact.select(
        "close_date", rates.centered_rolling_median(F.col("sell_rate"))
    )
    assert [median for _, median in sorted(to_multiset(medians.toDF("day", "m")))] == [
        1
    ] * 8 + [50] * 5
