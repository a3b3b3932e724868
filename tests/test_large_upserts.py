"""Tests for upserts and key checks on inputs too large for the session's default task count."""

import uuid
from random import Random

import pytest
from pyspark.sql import functions as F

from ratehouse.operators.constraints import (
    ConstraintError,
    enforce_keys,
    find_key_violations,
)
from ratehouse.operators.upsert import OnConflict, upsert
from ratehouse.warehouse.merges import upsert_into
from ratehouse.warehouse.tables import VersionedTable
from tests.builders import to_multiset, make_df


@pytest.fixture
def small_tasks(configure):
    configure({"spark.ratehouse.rowsPerTask": "200"})


@pytest.fixture
def widest_stage(spark):
    """Yield a function that returns the highest completed task count of any stage in this test."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)

    def get_max_task_count():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numCompletedTasks for stage in stages if stage)

    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.usefixtures("small_tasks")
def test_upsert_bounds_rows_per_task_for_large_batch_or_table(spark, warehouse):
    df = make_df(spark, "code long, seq long", [(code, code) for code in range(4000)])
    table = warehouse.add_table(VersionedTable, "large", df.schema, keys=["code"])
    for batch_df in (df, df.filter("code = 0")):
        upsert_into(table, batch_df, ["seq"])
        assert (
            max(
                to_multiset(
                    table.read().select(F.input_file_name().alias("file"))
                ).values()
            )
            < 300
        )
        assert to_multiset(table.read()) == to_multiset(df)


@pytest.mark.parametrize("order", [["seq"], ["rate", "seq"]])
@pytest.mark.parametrize("on_conflict", OnConflict)
def test_upsert_result_is_independent_of_task_count(spark, on_conflict, order):
    rng = Random(5)
    schema = "code long, symbol string, rate double, seq long"
    codes = [None, *[0] * 20, *range(40)]
    rates = [None, float("nan"), -1.0, 2.5]
    rows = [
        (rng.choice(codes), rng.choice([None, "a", "b"]), rng.choice(rates), seq)
        for seq in range(300)
    ]
    batch_df = make_df(spark, schema, rows + rows[::3]).repartition(5)
    target_df = make_df(
        spark, schema, [(code, "old", 2.5, 200) for code in (None, *range(20, 50))]
    )
    default_df, repartitioned_df = (
        upsert(target_df, batch_df, ["code"], order, on_conflict, num_tasks)
        for num_tasks in (None, 11)
    )
    string_casts = {"rate": F.col("rate").cast("string")}
    assert to_multiset(repartitioned_df.withColumns(string_casts)) == to_multiset(
        default_df.withColumns(string_casts)
    )


@pytest.mark.usefixtures("small_tasks")
def test_key_check_scales_task_count_with_input_size(spark, widest_stage):
    df = spark.range(4000, numPartitions=2)
    enforce_keys(df, ["id"])
    assert widest_stage() == 20
    for invalid_key, violation in ((7, "duplicate_key"), (None, "null_key")):
        with pytest.raises(ConstraintError, match=violation):
            enforce_keys(df.union(make_df(spark, "id long", [(invalid_key,)])), ["id"])


def test_key_check_plans_one_partial_and_one_final_aggregate(spark, capsys):
    find_key_violations(
        spark.range(10).selectExpr("id % 7 AS code"), ["code"]
    ).explain()
    assert capsys.readouterr().out.count("HashAggregate") == 2
