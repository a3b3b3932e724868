"""Time series checks for gaps, stale rates and parity mismatches in the fact table.

The fact table has one row per currency code and date, so the size of a per-currency window
partition is bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import all_positive, by_parity_type, currency_date_window
from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.ranking import with_daily_median
from ratehouse.schemas import QUOTE_KEY
from ratehouse.warehouse.currencies import with_currency


def find_gaps(fact: DataFrame) -> DataFrame:
    """Find ranges of missing trading days per currency. A trading day is any date with a quote."""
    date_window = Window.orderBy("day")
    # One row per trading day, which bounds both the window and the broadcast.
    calendar = F.broadcast(
        fact.select(F.col("close_date").alias("day"))
        .distinct()
        .select(
            "day",
            F.row_number().over(date_window).cast("bigint").alias("number"),
            F.lag("day").over(date_window).alias("previous"),
            F.lead("day").over(date_window).alias("next"),
        )
    )
    return (
        fact.select(
            *QUOTE_KEY,
            F.lag("close_date").over(currency_date_window()).alias("previous_date")
        )
        .join(calendar.alias("before"), F.col("previous_date") == F.col("before.day"))
        .join(calendar.alias("after"), F.col("close_date") == F.col("after.day"))
        .select(
            "currency_code",
            F.col("before.next").alias("gap_start"),
            F.col("after.previous").alias("gap_end"),
            (F.col("after.number") - F.col("before.number") - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def find_stale_runs(fact: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find runs of at least ``min_quotes`` consecutive quotes with unchanged rates per currency."""
    rate_columns = ("buy_rate", "sell_rate")
    rate_pair = F.when(all_not_null(rate_columns), F.struct(*rate_columns))
    is_unchanged = F.coalesce(
        rate_pair == F.lag(rate_pair).over(currency_date_window()), F.lit(False)
    )
    return (
        fact.select(*QUOTE_KEY, *rate_columns, is_unchanged.alias("repeats"))
        .withColumn("run", F.count_if(~F.col("repeats")).over(currency_date_window()))
        .filter(all_not_null(rate_columns))
        .groupBy("currency_code", "run", *rate_columns)
        .agg(
            F.min("close_date").alias("first_date"),
            F.max("close_date").alias("last_date"),
            F.count("*").alias("quote_count"),
        )
        .filter(F.col("quote_count") >= min_quotes)
        .select(
            "currency_code", "first_date", "last_date", "quote_count", *rate_columns
        )
    )


def find_parity_mismatches(
    fact: DataFrame, dimension: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Find quotes whose implied dollar rate is not within ``tolerance`` of the exact daily median.

    The rate and parity together imply the price of a dollar in home currency, which should be
    consistent across all quotes for a date. ``tolerance`` is a fraction of the median.
    """
    sell_rate, buy_parity, sell_parity = (
        F.col(name).cast("double")
        for name in ("sell_rate", "buy_parity", "sell_parity")
    )
    implied_rate = by_parity_type(
        per_dollar=sell_rate * buy_parity, in_dollars=sell_rate / sell_parity
    )
    valid_quotes = fact.filter(all_positive("sell_rate", "buy_parity", "sell_parity"))
    quotes = (
        with_currency(valid_quotes, dimension, "currency_type")
        .select(*QUOTE_KEY, "currency_type", implied_rate.alias("implied_dollar_rate"))
        .dropna(subset=["implied_dollar_rate"])
    )
    quotes_with_median = with_daily_median(
        quotes, "close_date", "implied_dollar_rate", ["currency_code"], "day_median"
    )
    median = F.col("day_median")
    return quotes_with_median.filter(
        F.abs(F.col("implied_dollar_rate") - median) > tolerance * median
    )
