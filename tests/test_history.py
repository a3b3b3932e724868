from random import Random

import pytest
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.operators.history import merge_history, roll_back_history
from ratehouse.operators.validity import find_history_issues
from ratehouse.plans import dimension
from ratehouse.plans.dimension import DimensionReport, to_currency_observations
from ratehouse.warehouse.currencies import CURRENCY, with_currency
from tests import models_by_hand as by_hand
from tests.builders import to_multiset, make_df, june, make_staged_df
from tests.random_tables import random_observations, random_versions

THREE_DAY_OBSERVATIONS = [
    *[
        (june(23), 10, "A", "AAA"),
        (june(23), 20, "B", "BBB"),
        (june(23), 30, "A", "CCC"),
    ],
    *[
        (june(24), 10, "A", "AAX"),
        (june(24), 20, "B", " BBB\t"),
        (june(24), 40, "A", "DDD"),
    ],
    *[
        (june(27), 10, "A", "AAA"),
        (june(27), 20, "A", "BBB"),
        (june(27), 20, "A", "BBX"),
    ],
]
EXPECTED_HISTORY = [
    (1, 10, "A", "AAA", june(23), june(23), False),
    (2, 20, "B", "BBB", june(23), june(26), False),
    (3, 30, "A", "CCC", june(23), None, True),
    (4, 10, "A", "AAX", june(24), june(26), False),
    (5, 40, "A", "DDD", june(24), None, True),
    (6, 10, "A", "AAA", june(27), None, True),
    (7, 20, "A", "BBB", june(27), june(26), False),
    (8, 20, "A", "BBX", june(27), None, True),
]


def merge(spark, versions, rows):
    observations = to_currency_observations(make_staged_df(spark, rows).repartition(5))
    return merge_history(
        make_df(spark, schemas.DIMENSION, versions), observations, CURRENCY
    )


def test_single_batch_merge_produces_valid_history(spark):
    history = merge(spark, [], THREE_DAY_OBSERVATIONS).history
    assert to_multiset(history) == to_multiset(EXPECTED_HISTORY)
    assert find_history_issues(history, CURRENCY).isEmpty()


def test_incremental_daily_merges_match_single_batch(spark, warehouse):
    for start in range(0, 9, 3):
        batch = THREE_DAY_OBSERVATIONS[start : start + 3]
        dimension.merge_day(warehouse, make_staged_df(spark, batch), batch[0][0])
    assert to_multiset(warehouse.dimension.read()) == to_multiset(EXPECTED_HISTORY)


def test_unguarded_replay_of_same_day_changes_adds_versions(spark):
    replay = merge(spark, EXPECTED_HISTORY, THREE_DAY_OBSERVATIONS[6:])
    assert to_multiset(replay.changes) == to_multiset(
        [
            (8, 20, "A", "BBX", june(27), june(26), False, "closed"),
            (9, 20, "A", "BBB", june(27), june(26), False, "opened"),
            (10, 20, "A", "BBX", june(27), None, True, "opened"),
        ]
    )


def test_catch_up_skips_replays_applies_corrections_and_logs_backdated_changes(
    spark, warehouse
):
    warehouse.dimension.append(make_df(spark, schemas.DIMENSION, EXPECTED_HISTORY))
    assert (
        dimension.catch_up(warehouse, make_staged_df(spark, THREE_DAY_OBSERVATIONS))
        == DimensionReport()
    )

    late_rows = [
        (june(27), 10, "A", "AAZ"),
        (june(24), 10, "A", "AAQ"),
        (june(23), 40, "A", "DDD"),
    ]
    assert dimension.catch_up(
        warehouse, make_staged_df(spark, late_rows)
    ) == DimensionReport(1, 1, 2)
    assert to_multiset(warehouse.dimension.read()) - to_multiset(
        EXPECTED_HISTORY
    ) == to_multiset(
        [
            (6, 10, "A", "AAA", june(27), june(26), False),
            (9, 10, "A", "AAZ", june(27), None, True),
        ]
    )
    assert to_multiset(warehouse.backdated_changes.read()) == to_multiset(
        [(*late_rows[1], 4, june(27)), (*late_rows[2], None, june(24))]
    )


@pytest.mark.parametrize("sightings", [150, 600, 6000])
def test_merge_matches_sequential_reference(spark, sightings):
    random = Random(sightings)
    versions = random_versions(random, 200, 80)
    rows = random_observations(random, sightings, 100)
    expected, _ = by_hand.merge_sequentially(
        versions, by_hand.get_ordered_entries(rows)
    )
    assert to_multiset(merge(spark, versions, rows).history) == to_multiset(expected)


def test_catch_up_matches_reference_and_is_idempotent(spark, warehouse):
    random = Random(1)
    versions = random_versions(random, 300, 100)
    rows = random_observations(random, 1500, 120)
    entries = by_hand.get_ordered_entries(rows)
    statuses = by_hand.replay_statuses(versions, entries)
    accepted_entries = [
        entry for entry in entries if statuses[entry[:2]] in ("apply", "correction")
    ]
    expected, _ = by_hand.merge_sequentially(versions, accepted_entries)
    assert set(statuses.values()) == {"apply", "skip", "correction", "backdated"}

    staged_df = make_staged_df(spark, rows)
    warehouse.dimension.append(make_df(spark, schemas.DIMENSION, versions))
    classified_df = dimension.classify_replays(staged_df, warehouse.dimension.read())
    assert to_multiset(classified_df, *schemas.QUOTE_KEY, "verdict") == to_multiset(
        (*k, v) for k, v in statuses.items()
    )
    for _ in range(2):
        dimension.catch_up(warehouse, staged_df)
        assert to_multiset(warehouse.dimension.read()) == to_multiset(expected)


@pytest.mark.parametrize("days", [1, 5])
def test_resolved_surrogate_keys_match_sequential_reference(spark, days):
    random = Random(2)
    versions = random_versions(random, 400, 80)
    rows = random_observations(random, 250, 100, days=days)
    entries = by_hand.get_ordered_entries(rows)
    _, resolved_ids = by_hand.merge_sequentially(versions, entries)
    ids = merge(spark, versions, rows).ids
    columns = (
        "effective_date",
        "currency_code",
        *schemas.NAME_COLUMNS,
        "currency_id",
        "is_new",
    )
    assert to_multiset(ids, *columns) == to_multiset(
        (*entry, *resolution) for entry, resolution in zip(entries, resolved_ids)
    )


def test_rollback_reopens_versions_current_before_cutoff(spark):
    cutoffs_df = make_df(
        spark, "currency_code long, since date", [(10, june(24)), (40, june(24))]
    )
    rolled_back_df = roll_back_history(
        make_df(spark, schemas.DIMENSION, EXPECTED_HISTORY), cutoffs_df, CURRENCY
    )
    unchanged = [version for version in EXPECTED_HISTORY if version[1] in (20, 30)]
    assert to_multiset(rolled_back_df) == to_multiset(
        [(1, 10, "A", "AAA", june(23), None, True), *unchanged]
    )


def test_point_in_time_join_selects_highest_valid_id(spark):
    versions = random_versions(Random(3), 300, 25)
    keys = [
        (june(day), code) for day in range(-1, 20) for code in [None, *range(1, 28)]
    ]
    quotes = make_df(spark, schemas.FACT, keys)
    joined_df = with_currency(
        quotes, make_df(spark, schemas.DIMENSION, versions), "currency_id"
    )
    assert to_multiset(joined_df, *schemas.QUOTE_KEY, "currency_id") == to_multiset(
        (day, code, (by_hand.get_version_as_of(versions, code, day) or [None])[0])
        for day, code in keys
    )


def test_merge_handles_skewed_currency_code(spark):
    rows = [(june(2), 1 if n % 3 else n, "A", f"S{n}") for n in range(3, 30_000)]
    changes_df = merge(spark, [], rows).changes
    assert changes_df.count() == len(rows)
    assert changes_df.filter(F.expr("symbol <> concat('S', currency_id + 2)")).isEmpty()
    assert to_multiset(
        changes_df.filter("is_current AND currency_code = 1"), "symbol"
    ) == to_multiset([("S29999",)])
