"""Anomaly scoring for staged quotes before they are loaded into the fact table.

The fact table provides a baseline profile for each currency: its daily rate and parity changes,
its spread, and how often its rate is unchanged. Each anomaly signal is normalized by that profile,
so a change that is normal for one currency can be an outlier for another. Change and spread
statistics are quantiles, which are robust to errors already in the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.rates import (
    all_positive,
    currency_date_window,
    median_of,
    safe_divide,
)
from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.joins import null_safe_join
from ratehouse.schemas import QUOTE_KEY, RATE, RATE_COLUMNS
from ratehouse.session import pin

# The normalized deviation at which the score reaches 0.5, the suspect threshold.
SUSPECT_DEVIATIONS = 6.0

# Default profile, used when the fact table has no usable history.
PRIOR_PROFILE = {
    "rate_step": 0.02,
    "parity_step": 0.02,
    "spread": 0.005,
    "spread_step": 0.02,
    "repeat_share": 0.05,
}

# Weight of the pooled profile, as an equivalent number of a currency's own quotes.
POOLED_QUOTES = 2

_MIN_SEQ = -(2**63)
_NEIGHBOURS = 3
_MIN_STEP = 0.001
_RATE_RESOLUTION = 10.0**-RATE.scale
_LEVEL_COLUMNS = {"rate": "sell_rate", "parity": "sell_parity"}


def learn_profiles(fact_df: DataFrame) -> DataFrame:
    """Compute each currency's ``quotes`` count and the statistics named in ``PRIOR_PROFILE``.

    Steps and spreads are on a log scale.
    """

    def abs_log_return(name: str) -> Column:
        return F.abs(F.ln(safe_divide(name, F.lag(name).over(currency_date_window()))))

    def p90(name: str) -> Column:
        return F.percentile(name, 0.9).alias(name)

    quotes = fact_df.filter(all_positive(*RATE_COLUMNS)).select(
        "currency_code",
        *(
            abs_log_return(column).alias(f"{level}_step")
            for level, column in _LEVEL_COLUMNS.items()
        ),
        _log_spread().alias("spread"),
    )
    spread_quantiles = F.percentile("spread", [0.1, 0.5, 0.9])
    repeat_count = F.count_if(F.col("rate_step") == 0)
    return quotes.groupBy("currency_code").agg(
        p90("rate_step"),
        p90("parity_step"),
        spread_quantiles[1].alias("spread"),
        (spread_quantiles[2] - spread_quantiles[0]).alias("spread_step"),
        ((repeat_count + 1) / (F.count("*") + 1)).alias("repeat_share"),
        F.count("*").alias("quotes"),
    )


def score_quotes(staged_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return each staged row with a ``score`` from 0 to 1 and, if ``is_suspect``, a ``reason``.

    A row with a ``missing_key``, a ``missing_rate``, a ``not_positive`` rate or a buy price above
    the sell price (``crossed``) scores 1. Other rows are scored by their strongest signal: a
    ``rate_jump`` or ``parity_jump`` relative to both the currency's nearest earlier quotes (of any
    age) and its nearest later ones, an ``unusual_spread``, or a rate that is ``frozen`` for
    improbably long. The fewer quotes a currency has in the fact table, the more its profile is
    shrunk toward the 90th percentile of all profiles.
    """
    profiles = pin(learn_profiles(fact_df))
    pooled_profile = profiles.agg(
        *(F.percentile_approx(name, 0.9).alias(name) for name in PRIOR_PROFILE)
    ).first()
    fallback = {
        name: pooled_profile[name] or prior for name, prior in PRIOR_PROFILE.items()
    }
    fallback["spread_step"] = max(fallback["spread_step"], fallback["spread"])
    weight = F.col("quotes") / (F.col("quotes") + POOLED_QUOTES)
    smoothed_profiles = profiles.withColumns(
        {
            name: weight * F.col(name) + (1 - weight) * pooled
            for name, pooled in fallback.items()
        }
    )
    baselines = _neighbouring_levels(staged_df, fact_df).join(
        smoothed_profiles, "currency_code", "left"
    )

    validation_error = (
        F.when(~all_not_null(QUOTE_KEY), "missing_key")
        .when(~all_not_null(RATE_COLUMNS), "missing_rate")
        .when(~all_positive(*RATE_COLUMNS), "not_positive")
        .when(F.expr("buy_rate > sell_rate OR buy_parity > sell_parity"), "crossed")
    )
    squared = F.pow("evidence.deviations", 2)
    score = F.when(
        validation_error.isNull(), squared / (squared + SUSPECT_DEVIATIONS**2)
    ).otherwise(1.0)
    is_suspect = F.col("score") >= 0.5
    return (
        null_safe_join(staged_df, baselines.fillna(fallback), QUOTE_KEY)
        .withColumns(
            {
                f"expected_{level}": _distance_to_nearest_median(level)
                for level in _LEVEL_COLUMNS
            }
        )
        .withColumn("evidence", _max_deviation())
        .withColumn("score", score)
        .select(
            "seq",
            *QUOTE_KEY,
            "sell_rate",
            "expected_rate",
            "score",
            is_suspect.alias("is_suspect"),
            F.when(is_suspect, F.coalesce(validation_error, "evidence.reason")).alias(
                "reason"
            ),
        )
    )


def _log_spread() -> Column:
    return F.ln(safe_divide("sell_rate", "buy_rate"))


def _neighbouring_levels(staged_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return the median levels before and after each staged key, and its consecutive rate repeats.

    Each key is reduced to its latest valid value, so the windows hold one row per day.
    """
    stored_df = fact_df.withColumn("seq", F.lit(_MIN_SEQ))
    daily_levels = (
        staged_df.filter(all_not_null(QUOTE_KEY))
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*QUOTE_KEY)
        .agg(
            *(
                F.max_by(column, F.when(all_positive(column), F.col("seq"))).alias(
                    level
                )
                for level, column in _LEVEL_COLUMNS.items()
            ),
            (F.max("seq") > _MIN_SEQ).alias("is_staged"),
        )
        .withColumns({level: F.col(level).cast("double") for level in _LEVEL_COLUMNS})
    )
    row_number = F.col("number")
    is_repeat = F.coalesce(
        F.col("rate") == F.lag("rate").over(currency_date_window()), F.lit(False)
    )
    last_change_row = F.max(F.when(~F.col("repeated"), row_number)).over(
        currency_date_window()
    )
    return (
        daily_levels.withColumns(
            {
                "number": F.row_number().over(currency_date_window()),
                "repeated": is_repeat,
            }
        )
        .select(
            *QUOTE_KEY,
            *(
                median
                for level in _LEVEL_COLUMNS
                for median in _neighbour_medians(level)
            ),
            (row_number - last_change_row).alias("repeats"),
            "is_staged",
        )
        .filter("is_staged")
    )


def _neighbour_medians(level: str) -> list[Column]:
    """Return the medians of the nearest valid values before and after a day, excluding that day.

    At the end of a series, missing later values fall back to values from further back.
    """

    def get_neighbour(direction: str, offset: int) -> Column:
        window_sql = "PARTITION BY currency_code ORDER BY close_date"
        return F.expr(
            f"{direction}({level}, {offset}) IGNORE NULLS OVER ({window_sql})"
        )

    offsets = range(1, _NEIGHBOURS + 1)
    before = median_of(*(get_neighbour("lag", offset) for offset in offsets))
    after = median_of(
        *(
            F.coalesce(
                get_neighbour("lead", offset),
                get_neighbour("lag", _NEIGHBOURS + offset),
                before,
            )
            for offset in offsets
        )
    )
    return [before.alias(f"{level}_before"), after.alias(f"{level}_after")]


def _distance_to_nearest_median(level: str) -> Column:
    """Return the neighbouring median that is closest to the quote.

    A lasting level shift leaves each quote close to one median, whereas a spike is far from both.
    """
    before = F.col(f"{level}_before")
    after = F.col(f"{level}_after")
    distance_before, distance_after = (
        F.abs(F.ln(safe_divide(_LEVEL_COLUMNS[level], median)))
        for median in (before, after)
    )
    return F.when(distance_after < distance_before, after).otherwise(
        F.coalesce(before, after)
    )


def _max_deviation() -> Column:
    """Return the strongest signal as a struct of normalized ``deviations`` and ``reason``."""

    def normalize(distance: Column, step_col: str, level: str) -> Column:
        # Only six decimal places are stored, so very small rates change in large relative steps.
        relative_resolution = _RATE_RESOLUTION / F.col(f"expected_{level}")
        return F.abs(distance) / F.greatest(
            F.col(step_col), relative_resolution, F.lit(_MIN_STEP)
        )

    def measure_jump(level: str) -> Column:
        return normalize(
            F.ln(safe_divide(_LEVEL_COLUMNS[level], f"expected_{level}")),
            f"{level}_step",
            level,
        )

    signals = {
        "rate_jump": measure_jump("rate"),
        "parity_jump": measure_jump("parity"),
        "unusual_spread": normalize(
            _log_spread() - F.col("spread"), "spread_step", "rate"
        ),
        # Approximate z-score with the same probability as this many consecutive repeats.
        "frozen": F.sqrt(-2 * F.col("repeats") * F.ln("repeat_share")),
    }
    return F.greatest(
        *(
            F.struct(
                F.zeroifnull(deviations).alias("deviations"),
                F.lit(reason).alias("reason"),
            )
            for reason, deviations in signals.items()
        )
    )
