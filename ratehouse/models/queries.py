"""Approximate and model-based queries over a snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ratehouse.models import forecast, risk_classes, sketches, suspects
from ratehouse.session import pin
from ratehouse.sources.snapshot import read_table, read_tables

logger = logging.getLogger(__name__)


def approx_rate_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of daily rate changes, for setting alert thresholds."""
    return sketches.monthly_change_quantiles(
        read_table(spark, folder, "closing_quotes")
    )


def approx_distinct_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct currencies and fact keys in staging, per month and overall."""
    return sketches.count_distinct_keys(read_table(spark, folder, "staged_quotes"))


def approx_frequent_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the currency codes that account for about 1% or more of staged rows."""
    return sketches.find_frequent_codes(read_table(spark, folder, "staged_quotes"))


def rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-sample forecasts for the last 30 days of the fact table.

    The errors of the model and the previous-rate baseline are logged and exposed in the temp view
    ``rate_forecast_errors``.
    """
    forecasts = pin(
        forecast.backtest(read_table(spark, folder, "closing_quotes")).forecasts
    )
    errors = forecast.compute_median_errors(forecasts)
    errors.createOrReplaceTempView("rate_forecast_errors")
    logger.info("median errors over the test period: %s", errors.first().asDict())
    return forecasts


def currency_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster currencies into four risk classes by volatility and spread."""
    fact = read_table(spark, folder, "closing_quotes")
    return risk_classes.assign_risk_classes(risk_classes.compute_risk_features(fact))


def suspect_quote_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each staged quote is to be wrong, given its currency's fact table history."""
    return suspects.score_quotes(
        *read_tables(spark, folder, "staged_quotes", "closing_quotes")
    )
