"""Approximate aggregations using mergeable sketches; each task shuffles one sketch per group."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.rates import safe_divide
from ratehouse.operators.constraints import all_not_null
from ratehouse.reports.moves import with_previous_rate
from ratehouse.schemas import QUOTE_KEY


def monthly_change_quantiles(
    fact: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate monthly quantiles of daily rate changes, within 1/``accuracy`` relative rank error."""
    change = safe_divide("sell_rate", "previous_rate") - 1
    estimates = F.percentile_approx(
        change, [pct / 100 for pct in percentiles], accuracy
    )
    by_month = (
        with_previous_rate(fact)
        .filter(F.col("previous_rate").isNotNull())
        .groupBy(F.trunc("close_date", "month").alias("month_start"))
        .agg(F.count("*").alias("change_count"), estimates.alias("estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
        .withColumn("quantiles", F.arrays_zip("pct", "estimate"))
    )
    quantiles = by_month.select("month_start", "change_count", F.inline("quantiles"))
    return quantiles.select("month_start", "pct", "change_count", "estimate")


def count_distinct_keys(staged: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct currency code and fact key counts, per month and overall (period ``all``).

    Theta sketches are exact up to 2**``log2_entries`` values; beyond that, the standard error is
    0.8% at the default size. Row order and duplicates do not affect the estimate.
    """
    columns = {"codes": F.col("currency_code"), "keys": F.xxhash64(*QUOTE_KEY)}
    sketches = (
        F.theta_sketch_agg(columns[name], log2_entries).alias(name) for name in columns
    )
    by_month = (
        staged.filter(all_not_null(QUOTE_KEY))
        .groupBy(F.trunc("close_date", "month").alias("month"))
        .agg(F.count("*").alias("rows"), *sketches)
    )
    periods = F.array(F.col("month").cast("string").substr(1, 7), F.lit("all"))
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, log2_entries)).alias(
            f"approx_{name}"
        )
        for name in columns
    )
    by_period = by_month.withColumn("period", F.explode(periods)).groupBy("period")
    return by_period.agg(F.sum("rows").alias("row_count"), *estimates)


def find_frequent_codes(staged: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the currency codes that account for at least ``min_support`` of rows with a code.

    False positives are possible, but none below half of ``min_support``. The frequent-items sketch
    is sized to keep its frequency error under a tenth of ``min_support``.
    """
    support_threshold = 0.75 * min_support
    top_k = F.lit(ceil(2 / min_support))
    max_tracked = F.lit(ceil(100 / min_support))
    sketch = staged.filter(F.col("currency_code").isNotNull()).agg(
        F.call_function(
            "approx_top_k", F.col("currency_code"), top_k, max_tracked
        ).alias("top"),
        F.count("*").alias("total_rows"),
    )
    codes = sketch.select(
        F.inline("top").alias("currency_code", "approx_rows"), "total_rows"
    )
    return codes.filter(F.col("approx_rows") >= support_threshold * F.col("total_rows"))
