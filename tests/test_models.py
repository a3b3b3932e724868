"""Tests that check estimates against their error bounds and trained models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product
from math import exp, isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.models import forecast, queries, risk_classes, sketches, suspects
from ratehouse.reports.sql import MOVES
from ratehouse.sources.snapshot import read_table
from tests.builders import to_multiset, make_df, june, make_sell_rates_df
from tests.snapshots import assert_matches_sql, run_sql, snapshot


def random_walk(rng, num_days, volatility, momentum=0.0):
    rate, log_return = rng.uniform(1, 9), 0.0
    for _ in range(num_days):
        log_return = momentum * log_return + rng.gauss(0, volatility)
        rate *= exp(log_return)
        yield round(rate, 6)


def test_approx_quantiles_are_within_rank_error(spark, any_snapshot):
    changes_by_month = defaultdict(list)
    for row in run_sql(
        f"FROM {MOVES} WHERE ratio > 0 ORDER BY ratio", any_snapshot
    ).to_pylist():
        changes_by_month[row["close_date"].replace(day=1)].append(row["ratio"] - 1)
    actual = sorted(
        to_multiset(queries.approx_rate_change_quantiles(spark, any_snapshot))
    )

    assert [row[:2] for row in actual] == sorted(
        product(changes_by_month, (1, 5, 50, 95, 99))
    )
    for month, percentile, count, estimate in actual:
        min_rank = bisect_left(changes_by_month[month], estimate) + 1
        max_rank = bisect_right(changes_by_month[month], estimate)
        tolerance = 0.002 * count + 1
        assert count == len(changes_by_month[month]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_distinct_counts_are_within_tolerance(spark, any_snapshot):
    keys_by_period = defaultdict(list)
    staged_df = read_table(spark, any_snapshot, "staged_quotes")
    for day, code in to_multiset(
        staged_df.select(*schemas.QUOTE_KEY).dropna()
    ).elements():
        keys_by_period[f"{day:%Y-%m}"].append((day, code))
        keys_by_period["all"].append((day, code))
    actual = queries.approx_distinct_currencies(spark, any_snapshot).collect()

    assert {row.period: row.row_count for row in actual} == {
        p: len(k) for p, k in keys_by_period.items()
    }
    for row in actual:
        assert row.approx_codes == len({code for _, code in keys_by_period[row.period]})
        assert row.approx_keys == pytest.approx(
            len(set(keys_by_period[row.period])), rel=0.03
        )


def test_duplicates_do_not_change_approx_distinct_counts(spark):
    staged_df = (
        spark.range(300_000).select(F.lit(june(2)), "id").toDF(*schemas.QUOTE_KEY)
    )
    baseline, with_duplicates = (
        to_multiset(
            sketches.count_distinct_keys(df), "period", "approx_codes", "approx_keys"
        )
        for df in (staged_df, staged_df.union(staged_df).repartition(5))
    )
    assert baseline == with_duplicates
    assert all(
        row[1:] == pytest.approx((300_000, 300_000), rel=0.03) for row in baseline
    )


def test_frequent_codes_are_within_error_bounds(spark, any_snapshot):
    staged_df = read_table(spark, any_snapshot, "staged_quotes")
    counts = Counter(
        code
        for (code,) in to_multiset(
            staged_df.select("currency_code").dropna()
        ).elements()
    )
    total = counts.total()
    frequent_df = queries.approx_frequent_currencies(spark, any_snapshot)
    actual = {row[0]: row[1:] for row in to_multiset(frequent_df)}

    assert {code for code in counts if counts[code] >= total / 100} <= set(actual)
    for code, (estimate, total_rows) in actual.items():
        assert total_rows == total
        assert counts[code] >= total / 200 >= abs(estimate - counts[code])


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = F.expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    )
    staged_df = spark.range(500_000).select(code_expr.alias("currency_code"))
    ((frequent_code, estimate, _),) = to_multiset(
        sketches.find_frequent_codes(staged_df)
    )
    assert (frequent_code, estimate) == (-1, pytest.approx(5000, abs=500))


def test_forecasts_holdout_quotes_of_currencies_with_history(spark, any_snapshot):
    forecasts_df = queries.rate_forecast(spark, any_snapshot)
    expected_sql = f"""
        SELECT close_date, currency_code, sell_rate, previous_rate
        FROM (SELECT *, (SELECT max(close_date) - 29 FROM closing_quotes) AS start FROM {MOVES})
        QUALIFY close_date >= start AND min(close_date) OVER (PARTITION BY currency_code) < start
    """
    assert_matches_sql(forecasts_df.drop("forecast_rate"), expected_sql, any_snapshot)
    assert all(
        rate > 0 and isfinite(rate)
        for (rate,) in to_multiset(forecasts_df, "forecast_rate")
    )


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark):
    queries.rate_forecast(spark, snapshot("sf0.01"))
    errors = spark.table("rate_forecast_errors").first()
    assert errors.forecast_count > 1000
    assert errors.model_error <= 1.02 * errors.previous_rate_error


def test_forecast_learns_momentum_without_lookahead_bias(spark):
    rng = Random(1)
    quotes = [
        (june(day), code, rate)
        for code in range(30)
        for day, rate in enumerate(random_walk(rng, 150, 0.005, momentum=0.7))
    ]
    result = forecast.backtest(make_sell_rates_df(spark, quotes))
    errors = forecast.compute_median_errors(result.forecasts).first()
    assert result.weights[0] == pytest.approx(0.7, abs=0.05)
    assert errors.model_error < 0.8 * errors.previous_rate_error

    spiked_quotes = [
        (d, code, round(100 * r, 6) if d == june(140) else r) for d, code, r in quotes
    ]
    spiked_forecasts_df = forecast.backtest(
        make_sell_rates_df(spark, spiked_quotes).repartition(3)
    ).forecasts
    columns = (*schemas.QUOTE_KEY, "forecast_rate")
    up_to_spike = F.col("close_date") <= june(140)
    assert to_multiset(spiked_forecasts_df.where(up_to_spike), *columns) == to_multiset(
        result.forecasts.where(up_to_spike), *columns
    )
    assert spiked_forecasts_df.where(
        ~up_to_spike & (F.col("forecast_rate") > 2 * F.col("sell_rate"))
    ).isEmpty()


def test_risk_clusters_are_compact_and_converged(spark, any_snapshot):
    clusters_df = queries.currency_behaviour_clusters(spark, any_snapshot)
    features_sql = """
        SELECT currency_code, median(abs(ln(sell / previous))) AS typical_move,
               median((sell_rate - buy_rate)::DOUBLE / sell) AS typical_spread
        FROM (SELECT *, sell_rate::DOUBLE AS sell,
                     lag(sell) OVER (PARTITION BY currency_code ORDER BY close_date) AS previous
              FROM closing_quotes WHERE buy_rate > 0 AND sell_rate > 0)
        GROUP BY currency_code HAVING count(*) >= 20
    """
    assert_matches_sql(clusters_df.drop("cluster_id"), features_sql, any_snapshot)
    clusters_pdf = clusters_df.toPandas()
    if clusters_pdf.empty:
        return
    points, labels = (
        clusters_pdf[list(risk_classes.RISK_FEATURES)].to_numpy(),
        clusters_pdf["cluster_id"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.98
    assert (
        squared_distances[range(len(labels)), labels].sum() <= 0.6 * (points**2).sum()
    )
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_identical_currencies_share_one_class(spark):
    schema = "currency_code long, typical_move double, typical_spread double"
    features_df = make_df(spark, schema, [(code, 0.1, 0.3) for code in range(7)])
    assert set(
        to_multiset(risk_classes.assign_risk_classes(features_df), "cluster_id")
    ) == {(0,)}


def test_outliers_do_not_reduce_risk_class_count(spark):
    schema = "currency_code long, typical_move double, typical_spread double"
    spreads = [-1e12, -1e6, *(code / 1000 for code in range(60))]
    features_df = make_df(
        spark, schema, [(code, 0.1, spread) for code, spread in enumerate(spreads)]
    )
    assert (
        len(to_multiset(risk_classes.assign_risk_classes(features_df), "cluster_id"))
        == 4
    )


def test_flags_only_quotes_with_injected_faults(spark):
    rng = Random(2)
    # Synthetic faults: each function maps valid rates to corrupted ones.
    faults = {
        "rate_jump": lambda buy, sell, buy_parity, sell_parity: (
            100 * buy,
            100 * sell,
            buy_parity,
            sell_parity,
        ),
        "parity_jump": lambda buy, sell, buy_parity, sell_parity: (
            buy,
            sell,
            buy_parity / 10,
            sell_parity / 10,
        ),
        "unusual_spread": lambda buy, sell, buy_parity, sell_parity: (
            0.9 * buy,
            sell,
            buy_parity,
            sell_parity,
        ),
        "crossed": lambda buy, sell, buy_parity, sell_parity: (
            sell,
            buy,
            buy_parity,
            sell_parity,
        ),
        "not_positive": lambda buy, sell, buy_parity, sell_parity: (
            buy,
            0,
            buy_parity,
            sell_parity,
        ),
        "missing_rate": lambda buy, sell, buy_parity, sell_parity: (
            buy,
            sell,
            None,
            sell_parity,
        ),
    }
    fact_rows = []
    staged_rows = [(0, None, 1)]
    injected_faults = {0: "missing_key"}
    for code in range(40):
        for day, rate in enumerate(random_walk(rng, 160, rng.choice([0.001, 0.03]))):
            rates = (0.998 * rate, rate, 5 / rate, 5.01 / rate)
            if day >= 100 and rng.random() < 0.03:
                injected_faults[len(staged_rows)] = rng.choice(list(faults))
                rates = faults[injected_faults[len(staged_rows)]](*rates)
            rates = [value and round(value, 6) for value in rates]
            if day >= 100:
                staged_rows.append(
                    (len(staged_rows), june(day), code, "A", "AAA", *rates)
                )
            elif code > 1:
                fact_rows.append((june(day), code, *rates))

    scores = suspects.score_quotes(
        make_df(spark, schemas.STAGING, staged_rows),
        make_df(spark, schemas.FACT, fact_rows),
    ).collect()
    assert len(scores) == len(staged_rows) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.seq: row.reason for row in scores if row.is_suspect} == injected_faults


def test_scores_quotes_against_per_currency_profiles(spark):
    rng = Random(3)
    fact_rows, staged_rows = [], []
    for code, volatility in {1: 0.001, 2: 0.04, 3: 0.0, 4: 0.01}.items():
        series = list(random_walk(rng, 130, volatility))
        if code in (1, 2):
            series[110] = round(1.06 * series[110], 6)
        else:
            series[110:118] = [series[110]] * 8
        for day, rate in enumerate(series):
            if day < 100:
                fact_rows.append((june(day), code, rate, rate, 1, 1))
            else:
                staged_rows.append(
                    (len(staged_rows), june(day), code, "A", "AAA", rate, rate, 1, 1)
                )
    scores_df = suspects.score_quotes(
        make_df(spark, schemas.STAGING, staged_rows),
        make_df(spark, schemas.FACT, fact_rows),
    )
    flagged = to_multiset(scores_df.where("is_suspect"), "currency_code", "reason")
    assert set(flagged) == {(1, "rate_jump"), (4, "frozen")}


def test_flags_100x_rate_jump_despite_long_gap_or_short_history(spark):
    cases = dict(enumerate([(15, 60), (400, 60), (400, 9), (15, 1)]))
    fact_rows, staged_rows = [], []
    for code, (gap_days, num_quotes) in cases.items():
        series = random_walk(Random(code), num_quotes, 0.005)
        fact_rows += [
            (june(-day), code, rate, rate, 1, 1) for day, rate in enumerate(series)
        ]
        spiked_rate = round(100 * fact_rows[-1][2], 6)
        staged_rows.append(
            (code, june(gap_days), code, "A", "AAA", spiked_rate, spiked_rate, 1, 1)
        )
    fact_df = make_df(spark, schemas.FACT, fact_rows)
    scores_df = suspects.score_quotes(
        make_df(spark, schemas.STAGING, staged_rows), fact_df
    )
    assert to_multiset(scores_df.where("score > 0.99"), "reason") == to_multiset(
        [("rate_jump",)] * len(cases)
    )
    assert suspects.learn_profiles(fact_df).count() == len(cases)


def test_forecast_learns_momentum_from_short_history(spark):
    series = random_walk(Random(1), 60, 0.01, momentum=0.7)
    weights = forecast.fit(
        make_sell_rates_df(spark, [(june(day), 1, r) for day, r in enumerate(series)])
    )
    assert 0.3 < weights[0] < 0.9


def test_every_staged_row_gets_one_score(spark, any_snapshot):
    scores_df = queries.suspect_quote_scores(spark, any_snapshot)
    staged_df = read_table(spark, any_snapshot, "staged_quotes")
    assert to_multiset(scores_df.where("score BETWEEN 0 AND 1"), "seq") == to_multiset(
        staged_df, "seq"
    )
