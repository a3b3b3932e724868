"""Sell rate changes, volatility and correlation.

Only valid quotes are used. "Previous" refers to the preceding valid quote, regardless of its age.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import currency_date_window, safe_divide
from ratehouse.reports.rates import filter_valid_quotes
from ratehouse.schemas import QUOTE_KEY, RATE


def with_previous_rate(fact: DataFrame) -> DataFrame:
    """Return each valid quote's ``sell_rate`` with its ``previous_date`` and ``previous_rate``."""
    return filter_valid_quotes(fact).select(
        *QUOTE_KEY,
        "sell_rate",
        F.lag("close_date").over(currency_date_window()).alias("previous_date"),
        F.lag("sell_rate").over(currency_date_window()).alias("previous_rate"),
    )


def relative_change() -> Column:
    """Compute the fractional change from the previous rate, where 0.01 is one percent."""
    return safe_divide(F.col("sell_rate") - F.col("previous_rate"), "previous_rate")


def log_return() -> Column:
    """Compute the log return, ``ln(sell_rate / previous_rate)``."""
    return F.ln(safe_divide("sell_rate", "previous_rate"))


def compute_daily_changes(fact: DataFrame) -> DataFrame:
    """Compute each quote's exact ``rate_change`` and its ``relative_change``."""
    change = (F.col("sell_rate") - F.col("previous_rate")).cast(RATE)
    return with_previous_rate(fact).withColumns(
        {"rate_change": change, "relative_change": relative_change()}
    )


def summarise_months(fact: DataFrame) -> DataFrame:
    """Compute monthly open, high, low, close, mean and month-over-month change per currency."""
    monthly_stats = (
        filter_valid_quotes(fact)
        .groupBy("currency_code", F.trunc("close_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("quote_count"),
            F.min_by("sell_rate", "close_date").alias("open_rate"),
            F.max("sell_rate").alias("high_rate"),
            F.min("sell_rate").alias("low_rate"),
            F.max_by("sell_rate", "close_date").alias("close_rate"),
            F.avg(F.col("sell_rate").cast("double")).alias("mean_rate"),
        )
    )
    month_window = Window.partitionBy("currency_code").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(month_window), 1) == F.col(
        "month_start"
    )
    change = safe_divide("close_rate", F.lag("close_rate").over(month_window)) - 1
    return monthly_stats.withColumn("month_change", F.when(is_consecutive, change))


def compute_rolling_statistics(fact: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each quote's mean, range and volatility over the trailing ``window_days``.

    The window is measured in calendar days and includes the quote's own date.
    """
    # Both windows order by day number, so the quotes are sorted only once.
    date_window = Window.partitionBy("currency_code").orderBy("day_number")
    rolling_window = date_window.rangeBetween(1 - window_days, Window.currentRow)
    returns = (
        filter_valid_quotes(fact)
        .withColumn("day_number", F.unix_date("close_date"))
        .withColumn("previous_rate", F.lag("sell_rate").over(date_window))
        .withColumns({"move": log_return(), "rate": F.col("sell_rate").cast("double")})
    )
    return returns.select(
        *QUOTE_KEY,
        F.count("*").over(rolling_window).alias("quote_count"),
        F.avg("rate").over(rolling_window).alias("mean_rate"),
        F.min("sell_rate").over(rolling_window).alias("low_rate"),
        F.max("sell_rate").over(rolling_window).alias("high_rate"),
        F.stddev_samp("move").over(rolling_window).alias("volatility"),
    )


def find_top_movers(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers per date, breaking ties by lowest currency code.

    Spark applies the ``top_n`` limit before the shuffle, so a date's full set of quotes is never
    shuffled to a single task.
    """
    change = F.col("relative_change")
    rank_window = Window.partitionBy("close_date", "direction").orderBy(
        F.desc("size"), "currency_code"
    )
    return (
        compute_daily_changes(fact)
        .filter(F.col("rate_change") != 0)
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .withColumn("size", F.round(F.abs(change), 9))
        .select(
            "close_date",
            "direction",
            F.row_number().over(rank_window).alias("place"),
            "currency_code",
            "sell_rate",
            "previous_rate",
            change,
        )
        .filter(F.col("place") <= top_n)
    )


def get_current_code(dimension: DataFrame, symbol: str) -> int | None:
    """Return the current code for ``symbol``, using the latest version if several match."""
    matching_versions = dimension.filter(
        F.col("is_current") & (F.col("symbol") == symbol)
    )
    versions_with_code = matching_versions.filter(F.col("currency_code").isNotNull())
    return versions_with_code.agg(F.max_by("currency_code", "currency_id")).first()[0]


def correlate_with(
    fact: DataFrame, base_code: int | None, min_pairs: int = 20
) -> DataFrame:
    """Compute each currency's log return ``correlation`` and ``beta`` against a base currency.

    Each return is paired only with the base currency's return between the same two dates.
    """
    join_keys = ["close_date", "previous_date"]
    returns = with_previous_rate(fact).select(
        "currency_code", *join_keys, log_return().alias("own")
    )
    base_quotes = fact.filter(F.col("currency_code") == F.lit(base_code))
    # One row per date, so this is small enough to broadcast.
    base_returns = F.broadcast(
        with_previous_rate(base_quotes).select(*join_keys, log_return().alias("base"))
    )

    # Compare min and max to detect a constant series, as rounding error can leave variance nonzero.
    currency_varies, base_varies = (
        F.min(column) < F.max(column) for column in ("own", "base")
    )
    covariance = F.covar_pop("own", "base")
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop("own") * F.var_pop("base")))
    return (
        returns.join(base_returns, join_keys)
        .groupBy("currency_code")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(currency_varies & base_varies, correlation).alias("correlation"),
            F.when(base_varies, F.try_divide(covariance, F.var_pop("base"))).alias(
                "beta"
            ),
        )
        .filter(F.col("pair_count") >= min_pairs)
    )
