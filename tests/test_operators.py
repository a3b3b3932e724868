from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from ratehouse.operators.components import component_roots, link_by_shared_value
from ratehouse.operators.constraints import (
    ConstraintError,
    enforce_keys,
    find_key_violations,
)
from ratehouse.operators.joins import as_of_join
from ratehouse.operators.ranking import number_rows, with_daily_median
from ratehouse.operators.upsert import OnConflict, upsert
from tests.builders import to_multiset, make_df, june


@pytest.mark.parametrize(
    ("on_conflict", "expected"),
    [
        (OnConflict.UPDATE, [(10, None, 3, "updated", 1), (30, "e", 5, "inserted", 1)]),
        (OnConflict.IGNORE, [(10, "a", 9, "kept", 2), (30, "d", 2, "inserted", 1)]),
        (OnConflict.NEWEST, [(10, "a", 9, "kept", 2), (30, "e", 5, "inserted", 1)]),
    ],
)
def test_upsert_resolves_conflicts_and_preserves_unmatched_rows(
    spark, on_conflict, expected
):
    schema = "code long, value string, seq long"
    target_df = make_df(spark, schema, [(10, "a", 9), (20, "b", 9)])
    batch_rows = [
        (10, "c", 1),
        (30, "d", 2),
        (10, None, 3),
        (None, "x", 4),
        (30, "e", 5),
    ]
    merged_df = upsert(
        target_df, make_df(spark, schema, batch_rows), ["code"], ["seq"], on_conflict
    )
    assert to_multiset(merged_df) == to_multiset([*expected, (20, "b", 9, "kept", 0)])


def test_upsert_treats_target_row_with_null_sequence_as_oldest(spark):
    schema = "code long, value string, seq long"
    target_df = make_df(spark, schema, [(1, "old", None), (2, "old", 1)])
    batch_df = make_df(spark, schema, [(1, "new", -5), (2, "new", 2)])
    merged_df = upsert(target_df, batch_df, ["code"], ["seq"], OnConflict.NEWEST)
    assert to_multiset(merged_df, *target_df.columns) == to_multiset(batch_df)


def test_key_violations(spark):
    rows = [
        (1, "a", 1),
        (2, "a", 2),
        (2, "a", 3),
        (2, None, 4),
        (None, "a", 5),
        (3, None, 6),
    ]
    df = make_df(spark, "id long, name string, seq long", rows)
    assert to_multiset(
        find_key_violations(df, ["id"], ["name"], ["name"], "seq")
    ) == to_multiset(
        [
            (2, "duplicate_key", 3, 2, 2, 4),
            (None, "null_key", 1, 1, 5, 5),
            (3, "missing_value", 1, 1, 6, 6),
        ]
    )
    enforce_keys(df, ["seq"])
    with pytest.raises(ConstraintError, match="missing_value"):
        enforce_keys(df, ["seq"], ["name"])


def test_as_of_join_matches_brute_force_lookup(spark):
    rng = Random(4)
    series = [
        (code, june(day), rng.choice([None, day, day]))
        for code in range(5)
        for day in rng.sample(range(40), 8)
    ]
    days = [None, *map(june, range(-3, 45))]
    rows = [
        (rng.choice([None, *range(6)]), *rng.choices(days, k=2)) for _ in range(800)
    ]

    def lookup_as_of(code, day):
        candidates = [
            row[1:] for row in series if row[0] == code and day and row[1] <= day
        ]
        return max(
            (row for row in candidates if row[1] is not None), default=(None, None)
        )[1]

    joined_df = as_of_join(
        make_df(spark, "code long, issued date, paid date", rows),
        make_df(spark, "code long, day date, value long", series),
        ["code"],
        "day",
        {"first": F.col("issued"), "second": F.col("paid")},
    )
    actual_df = joined_df.select(
        "code", "issued", "paid", "first.value", F.col("second.value").alias("v")
    )
    assert to_multiset(actual_df) == to_multiset(
        (c, a, b, lookup_as_of(c, a), lookup_as_of(c, b)) for c, a, b in rows
    )


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = Random(5)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), value) for value in rng.sample(range(10**9), 2000)
    ]
    df = make_df(spark, "code long, value long", rows)

    numbered_rows = enumerate(sorted(rows, key=lambda row: row[1]), start=1)
    assert to_multiset(number_rows(df, ["value"], "n")) == to_multiset(
        (*row, n) for n, row in numbered_rows
    )
    assert to_multiset(number_rows(df, ["value"], "n", within=["code"])) == to_multiset(
        (*row, n)
        for code in (1, 2, 3)
        for n, row in enumerate(sorted(row for row in rows if row[0] == code), start=1)
    )


@pytest.mark.usefixtures("many_partitions")
def test_daily_medians_are_exact(spark):
    rng = Random(6)
    values = {
        june(size): [rng.random() for _ in range(size)] for size in (1, 2, 5, 3000)
    }
    values[june(0)] = [1.0] * 500 + [2.0] * 500
    rows = [(day, value, n) for day in values for n, value in enumerate(values[day])]
    df = make_df(spark, "day date, value double, n long", rows)
    assert to_multiset(
        with_daily_median(df, "day", "value", ["n"], "middle")
    ) == to_multiset(
        (*row, day_median)
        for day in values
        for day_median in [median(values[day])]
        for row in rows
        if row[0] == day
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = Random(7)
    nodes = rng.sample(range(10_000), 1500)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:1000]
    other_nodes = nodes[1000:]
    node_values = [
        (node, f"link {n + step}")
        for n, node in enumerate(chain_nodes)
        for step in (0, 1)
    ]
    node_values += [(node, "shared") for node in star_nodes]
    node_values += zip(
        rng.choices(other_nodes, k=600),
        rng.choices([None, *map(str, range(400))], k=600),
    )

    component_by_node = {node: {node} for node in nodes}
    first_node_by_value = {}
    for node, value in node_values:
        if value is not None:
            merged = (
                component_by_node[node]
                | component_by_node[first_node_by_value.setdefault(value, node)]
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = link_by_shared_value(
        make_df(spark, "code long, symbol string", node_values), "code", "symbol"
    )
    assert edges_df.count() < len(node_values)
    assert to_multiset(component_roots(edges_df)) == to_multiset(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )


def test_plan_size_estimate_stays_bounded_for_long_chain(spark):
    roots_df = component_roots(
        spark.range(1, 5000).selectExpr("id AS node", "id - 1 AS parent")
    )
    assert roots_df.groupBy("root").count().collect() == [(0, 4999)]
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000
    )
