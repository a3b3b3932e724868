"""Forecast each currency's next sell rate with an autoregression pooled across all currencies.

The forecast starts from an *anchor*: the previous rate or, if that looks like a feed error, the
median of the last few rates. The model predicts the log return from that anchor.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import (
    currency_date_window,
    is_plausible_rate,
    median_of,
    safe_divide,
)
from ratehouse.functions.times import date_literal
from ratehouse.operators.days import get_date_bounds
from ratehouse.reports.moves import log_return, with_previous_rate
from ratehouse.schemas import QUOTE_KEY

FEATURES = ("last_move", "move_before", "drift")

# A log return of this size gets weight 0.5. Much larger ones are errors or one-off events, which
# have almost no predictive value for the next day.
HALF_WEIGHT_MOVE = 0.1
# L2 regularisation strength, equivalent to ten observations of a 1% return.
RIDGE_PENALTY = 0.001

_ANCHOR_QUOTES = 3
_DRIFT_QUOTES = 60
# Floating-point sums over partitions vary slightly between runs; rounding keeps results stable.
_WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class Backtest:
    """The ``weights`` of ``FEATURES`` fitted before ``first_day``, and the test period's forecasts."""

    first_day: date
    weights: tuple[float, ...]
    forecasts: DataFrame


def backtest(fact: DataFrame, test_days: int = 30) -> Backtest:
    """Train on all but the last ``test_days`` calendar days, then forecast each held-out quote.

    Every forecast uses only earlier quotes. Currencies first seen in the test period are excluded.
    """
    _, test_end = get_date_bounds(fact)
    test_start = date.fromordinal(max(test_end.toordinal() - test_days + 1, 1))
    in_test = F.col("close_date") >= date_literal(test_start)
    weights = fit(fact.filter(~in_test))
    predicted_return = sum(
        weight * F.col(name) for weight, name in zip(weights, FEATURES)
    )
    forecast = F.col("anchor") * F.exp(predicted_return)
    forecasts = (
        _with_features(fact)
        .withColumn("first_quoted", F.min("close_date").over(currency_date_window()))
        .filter(in_test & (F.col("first_quoted") < date_literal(test_start)))
        .select(
            *QUOTE_KEY, "sell_rate", "previous_rate", forecast.alias("forecast_rate")
        )
    )
    return Backtest(test_start, weights, forecasts)


def fit(fact: DataFrame, penalty: float = RIDGE_PENALTY) -> tuple[float, ...]:
    """Fit the weights of ``FEATURES`` by weighted ridge regression; small samples shrink them.

    A single aggregation builds the normal equations, which have one row per feature.
    """

    def weighted_sum(feature: str, other: Column) -> Column:
        return F.zeroifnull(F.sum(F.col("weight") * F.col(feature) * other))

    columns = [*map(F.col, FEATURES), log_return()]
    equations = (
        F.array(*(weighted_sum(name, other) for other in columns)) for name in FEATURES
    )
    system = np.array(_with_features(fact).agg(*equations).first())
    weights = np.linalg.solve(
        system[:, :-1] + penalty * np.eye(len(FEATURES)), system[:, -1]
    )
    return tuple(weights.round(_WEIGHT_DIGITS).tolist())


def compute_median_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median absolute log error of the model and the previous-rate baseline."""

    def median_error(estimate_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.ln(safe_divide(estimate_col, "sell_rate"))), 0.5
        )

    return forecasts.agg(
        F.count("*").alias("forecast_count"),
        median_error("forecast_rate").alias("model_error"),
        median_error("previous_rate").alias("previous_rate_error"),
    )


def _with_features(fact: DataFrame) -> DataFrame:
    """Return each usable quote with its ``weight``, weighted ``move``, ``anchor`` and ``FEATURES``."""
    previous = F.col("previous_rate").cast("double")
    recent_median = F.col("recent").cast("double")
    lagged_rates = (
        F.lag("sell_rate", n + 1).over(currency_date_window())
        for n in range(_ANCHOR_QUOTES)
    )
    cumulative_return = F.sum("move").over(
        currency_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )

    def lag_or_zero(name: str, offset: int) -> Column:
        return F.zeroifnull(F.lag(name, offset).over(currency_date_window()))

    return (
        with_previous_rate(fact)
        .withColumn("weight", 1 / (1 + F.pow(log_return() / HALF_WEIGHT_MOVE, 4)))
        .withColumn("move", F.col("weight") * log_return())
        .withColumns(
            {
                "moved": F.zeroifnull(cumulative_return),
                "recent": median_of(*lagged_rates),
            }
        )
        .withColumns(
            {
                "anchor": F.when(
                    is_plausible_rate(previous, recent_median), previous
                ).otherwise(recent_median),
                "last_move": lag_or_zero("move", 1),
                "move_before": lag_or_zero("move", 2),
                "drift": (F.col("moved") - lag_or_zero("moved", _DRIFT_QUOTES))
                / _DRIFT_QUOTES,
            }
        )
    )
