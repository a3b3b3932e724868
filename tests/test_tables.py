import uuid
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.functions.times import to_market_time, utc_now
from ratehouse.operators.constraints import ConstraintError
from ratehouse.plans.fact import upsert_quotes
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.merges import UpsertReport
from ratehouse.warehouse.tables import DatePartitionedTable, VersionedTable
from tests.builders import (
    to_multiset,
    list_data_files,
    make_df,
    june,
    make_sell_rates_df,
)

VERSION = (1, 10, "A", "AAA", june(2), None, True)


def reopen_warehouse(warehouse):
    """Reopen the same root directory with a new table prefix to simulate a new session."""
    reopened = Warehouse(warehouse.spark, warehouse.root, f"test_{uuid.uuid4().hex}_")
    reopened.create()
    return reopened


def test_defaults_fill_missing_columns_but_not_nulls(spark, warehouse):
    warehouse.dimension.append(
        make_df(spark, "valid_from date, currency_id long", [(june(2), 1)])
    )
    warehouse.fact.append(
        make_df(spark, "currency_code long, close_date date", [(1, june(2))])
    )
    warehouse.fact.append(make_sell_rates_df(spark, [(june(2), 2, 1)]))

    assert to_multiset(
        warehouse.dimension.read(), "currency_id", "is_current"
    ) == to_multiset([(1, True)])
    timestamps = dict(
        to_multiset(warehouse.fact.read(), "currency_code", "processed_at").keys()
    )
    assert abs(timestamps[1] - to_market_time(utc_now())) < timedelta(minutes=5)
    assert timestamps[2] is None


def test_new_catalog_registers_existing_tables(spark, tmp_path):
    warehouse = reopen_warehouse(Warehouse(spark, str(tmp_path / "it's a warehouse")))
    quotes_df = make_sell_rates_df(spark, [(june(2), 1, 1), (june(3), 1, 2)])
    warehouse.fact.append(quotes_df)
    warehouse.dimension.replace(make_df(spark, schemas.DIMENSION, [VERSION]))
    for instance in (warehouse, reopen_warehouse(warehouse)):
        instance.create()
        assert to_multiset(instance.fact.read()) == to_multiset(quotes_df)
        assert to_multiset(instance.dimension.read()) == to_multiset([VERSION])


def test_create_rejects_tables_registered_at_another_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="not at"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).create()


def test_failed_version_is_not_published(spark, warehouse):
    valid_df = make_df(spark, schemas.DIMENSION, [VERSION])
    warehouse.dimension.replace(valid_df)
    with pytest.raises(ConstraintError, match="duplicate_key"):
        warehouse.dimension.replace(valid_df.union(valid_df))
    with pytest.raises(ConstraintError, match="missing_value"):
        warehouse.dimension.replace(make_df(spark, schemas.DIMENSION, [(2, 10)]))
    with pytest.raises(PySparkException, match="task lost"):
        failing_col = F.raise_error("task lost").cast("string")
        warehouse.dimension.replace(
            valid_df.repartition(2).withColumn("symbol", failing_col)
        )
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert to_multiset(instance.dimension.read()) == to_multiset([VERSION])


def test_upsert_rewrites_only_affected_partitions_and_keeps_unmatched_rows(
    spark, warehouse
):
    warehouse.fact.append(
        make_sell_rates_df(
            spark, [(june(1), 10, 1), (june(2), 10, 1), (june(2), 20, 2)]
        )
    )
    unaffected_files = list_data_files(warehouse.fact, "*=2025-06-01")
    rows = [
        (1, june(2), 10, 5),
        (2, june(2), 30, 3),
        (3, june(2), 10, 6),
        (4, june(1), None, 7),
    ]
    batch_df = make_df(
        spark, schemas.STAGING, [(*row[:3], None, None, None, row[3]) for row in rows]
    )

    now = to_market_time(utc_now())
    assert upsert_quotes(
        warehouse, batch_df.drop("processed_at"), now=now
    ) == UpsertReport(3, 1)
    assert to_multiset(
        warehouse.fact.read(), *schemas.QUOTE_KEY, "sell_rate", "processed_at"
    ) == to_multiset(
        [
            (june(1), 10, 1, None),
            (june(2), 10, 6, now),
            (june(2), 20, 2, None),
            (june(2), 30, 3, now),
        ]
    )
    assert unaffected_files and unaffected_files <= list_data_files(warehouse.fact)

    written_files = list_data_files(warehouse.fact)
    assert upsert_quotes(warehouse, batch_df.limit(0)) == UpsertReport()
    assert list_data_files(warehouse.fact) == written_files


def test_partition_with_duplicate_key_is_not_published(spark, warehouse):
    duplicates_df = make_sell_rates_df(spark, [(june(2), 10, 1), (june(2), 10, 2)])
    warehouse.fact.append(duplicates_df)
    with pytest.raises(ConstraintError, match="duplicate_key"):
        upsert_quotes(warehouse, make_df(spark, schemas.STAGING, [(1, june(2), 20)]))
    assert to_multiset(warehouse.fact.read()) == to_multiset(duplicates_df)


def test_interrupted_partition_swap_loses_no_rows(spark, warehouse):
    warehouse.fact.append(make_sell_rates_df(spark, [(june(2), 10, 1)]))
    batch_df = make_df(spark, schemas.STAGING, [(1, june(2), 20)])

    def delete_partition_and_fail(table, name):
        for file in list_data_files(table):
            file.unlink()
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "_swap_in", delete_partition_and_fail)
        upsert_quotes(warehouse, batch_df)
    restarted = reopen_warehouse(warehouse)
    upsert_quotes(restarted, batch_df)
    upsert_quotes(restarted, make_df(spark, schemas.STAGING, [(2, june(2), 30)]))
    restarted.fact.recover()
    assert to_multiset(restarted.fact.read(), "currency_code") == to_multiset(
        [(10,), (20,), (30,)]
    )


def test_upsert_evaluates_merge_once(spark, warehouse):
    warehouse.fact.append(
        make_sell_rates_df(spark, [(june(2), 10, 1), (june(3), 10, 1)])
    )
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda seq: udf_calls.add(1) or seq, "long")
    batch_df = make_df(spark, schemas.STAGING, [(1, june(2), 10)]).withColumn(
        "seq", counting_udf("seq")
    )
    upsert_quotes(warehouse, batch_df)
    actions_df = upsert_quotes(warehouse, batch_df, explain=True).explained
    assert to_multiset(actions_df, "close_date", "action") == to_multiset(
        [(june(2), "updated"), (june(3), "kept")]
    )
    assert udf_calls.value == 2


def test_job_expires_only_its_own_versions(spark, warehouse):
    df = make_df(spark, schemas.DIMENSION, [VERSION])
    warehouse.add_table(VersionedTable, "often", df.schema).replace(df)
    table = warehouse.add_table(VersionedTable, "often", df.schema, kept_versions=2)
    for _ in range(3):
        table.replace(df)
    assert {int(file.parent.name[1:]) for file in list_data_files(table)} == {1, 3, 4}


def test_file_log_partitions_are_written_by_multiple_tasks(spark, warehouse):
    days = [june(day) for day in range(1, 31)]
    rows = [
        (day, fetch_id, None, 1, 0, 0, "accepted")
        for day in days
        for fetch_id in (1, 2)
    ]
    warehouse.file_log.record_days(make_df(spark, schemas.FILE_LOG, rows), days)
    files = warehouse.file_log.read().inputFiles()
    assert len(files) == len(days)
    assert len({file.split("/part-")[1][:5] for file in files}) > 1
    assert warehouse.file_log.read().count() == len(rows)
