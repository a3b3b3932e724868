"""Run the load steps against a snapshot. Steps that write use a scratch copy of its tables."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.functions.times import date_literal, timestamp_literal
from ratehouse.operators.days import get_date_bounds
from ratehouse.operators.history import (
    EFFECTIVE_DATE_COLUMN,
    history_schema,
    to_observations,
)
from ratehouse.operators.joins import null_safe_join
from ratehouse.operators.upsert import OnConflict, deduplicate_by_key
from ratehouse.operators.validity import HistorySpec
from ratehouse.plans import dimension
from ratehouse.plans.fact import load_payloads, read_payloads, upsert_quotes
from ratehouse.plans.loads import load_staged
from ratehouse.quality.views import count_nulls_and_zeros
from ratehouse.schemas import NAME_COLUMNS, QUOTE, QUOTE_KEY
from ratehouse.session import pin
from ratehouse.sources.database import trial_database
from ratehouse.sources.json_records import explode_records
from ratehouse.sources.snapshot import read_table, read_tables
from ratehouse.warehouse.currencies import CURRENCY, with_currency
from ratehouse.warehouse.layout import make_scratch_warehouse, create_seeded_warehouse
from ratehouse.warehouse.merges import merge_history_into, upsert_into
from ratehouse.warehouse.tables import VersionedTable

USER_ACTIVITY = HistorySpec(
    ("user_id",), ("event_type",), "version_no", ids_per_key=True
)

SHIPMENT_KEY = ("l_partkey", "l_suppkey")
SHIPMENT_ORDER = (
    "l_shipdate",
    "l_orderkey",
    "l_linenumber",
    "l_quantity",
    "l_extendedprice",
)


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a warehouse, rerun table creation, and return row and non-null counts per column."""
    tables = read_tables(
        spark, folder, "staged_quotes", "currency_versions", "closing_quotes"
    )
    warehouse = create_seeded_warehouse(spark, *tables)
    warehouse.create()
    counts = (
        count_nulls_and_zeros(table.read(), zero_checked=()).select(
            F.lit(table.name.split(".")[-1]).alias("table_name"),
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("null_count")).alias("filled_count"),
        )
        for table in (warehouse.staging, warehouse.dimension, warehouse.fact)
    )
    return reduce(DataFrame.unionByName, counts)


def staging_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staged days; return each fact row with its currency version as of its date."""
    staged, versions, quotes = read_tables(
        spark, folder, "staged_quotes", "currency_versions", "closing_quotes"
    )
    warehouse = create_seeded_warehouse(spark, staged, versions, quotes)
    load_staged(warehouse, *get_date_bounds(staged))
    fact = warehouse.fact.read()
    history = warehouse.dimension.read()
    return with_currency(fact, history, "currency_id", *NAME_COLUMNS)


def json_records_import(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all JSON payloads into typed records, logging any malformed payloads."""
    payloads = read_table(spark, folder, "quote_payloads")
    valid_payloads, _ = read_payloads(make_scratch_warehouse(spark), payloads)
    return explode_records(valid_payloads).select(
        "payload_id", "record_no", *QUOTE.names, "processed_at"
    )


def json_payloads_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after upserting the records from all JSON payloads."""
    payloads, quotes = read_tables(spark, folder, "quote_payloads", "closing_quotes")
    warehouse = create_seeded_warehouse(spark, fact=quotes)
    load_payloads(warehouse, payloads)
    return warehouse.fact.read()


def currency_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged day's distinct currencies, the input to the dimension merge."""
    return dimension.list_candidates(read_table(spark, folder, "staged_quotes"))


def currency_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how merging the latest staged day would affect each currency."""
    staged, versions = _read_staging_and_dimension(spark, folder)
    return dimension.preview_changes(_get_latest_staged_day(staged)[1], versions)


def scd2_merge_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after merging the latest staged day into it."""
    staged, versions = _read_staging_and_dimension(spark, folder)
    warehouse = create_seeded_warehouse(spark, dimension=versions)
    latest_date, batch = _get_latest_staged_day(staged)
    dimension.merge_day(warehouse, batch, latest_date)
    return warehouse.dimension.read()


def dimension_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions that the latest staged day closes or opens, for downstream replicas."""
    staged, versions = _read_staging_and_dimension(spark, folder)
    latest_date, batch = _get_latest_staged_day(staged)
    return dimension.list_changes(batch, versions, latest_date)


def resolve_currency_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest staged day and return each currency's existing or new surrogate key."""
    staged, versions = _read_staging_and_dimension(spark, folder)
    latest_date, batch = _get_latest_staged_day(staged)
    report = dimension.merge_day(
        create_seeded_warehouse(spark, dimension=versions), batch, latest_date
    )
    return report.ids().drop(EFFECTIVE_DATE_COLUMN)


def scd2_history_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension rebuilt from the staged data alone."""
    warehouse = create_seeded_warehouse(spark)
    dimension.rebuild(warehouse, read_table(spark, folder, "staged_quotes"))
    return warehouse.dimension.read()


def scd2_replay_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each staged currency and date as new, already loaded, a correction or backdated."""
    return dimension.classify_replays(*_read_staging_and_dimension(spark, folder))


def scd2_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension after merging all staged days that are not loaded yet."""
    staged, versions = _read_staging_and_dimension(spark, folder)
    warehouse = create_seeded_warehouse(spark, dimension=versions)
    dimension.catch_up(warehouse, staged)
    return warehouse.dimension.read()


def scd2_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the dimension so every quote matches one version; return it with each row's action."""
    versions, quotes = read_tables(spark, folder, "currency_versions", "closing_quotes")
    return dimension.repair(create_seeded_warehouse(spark, dimension=versions), quotes)


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after upserting all staged rows, with each row's ``action``."""
    return _upsert_staged_into_fact(spark, folder, OnConflict.UPDATE, "action")


def fact_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after inserting only new keys, with each key's ``ignored_rows``."""
    return _upsert_staged_into_fact(spark, folder, OnConflict.IGNORE, "ignored_rows")


def scd2_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Use the generic SCD Type 2 merge to build the history of each user's event type."""
    events = read_table(spark, folder, "events")
    history = make_scratch_warehouse(spark).add_table(
        VersionedTable,
        "user_activity",
        history_schema(events.schema, USER_ACTIVITY),
        keys=["user_id", "version_no"],
        required=["valid_from"],
    )
    observations = to_observations(
        events, USER_ACTIVITY, F.col("ts").cast("date"), F.col("ts")
    )
    merge_history_into(history, observations, USER_ACTIVITY)
    return history.read()


def upsert_any_table(
    spark: SparkSession, folder: str, second_batch_from: datetime = datetime(1999, 1, 1)
) -> DataFrame:
    """Use the generic upsert to keep the latest shipment for each part and supplier."""
    shipments = read_table(spark, folder, "lineitem").select(
        *SHIPMENT_KEY, *SHIPMENT_ORDER
    )
    target_table = make_scratch_warehouse(spark).add_table(
        VersionedTable, "latest_shipment", shipments.schema, keys=SHIPMENT_KEY
    )
    in_first_batch = F.col("l_shipdate") < timestamp_literal(second_batch_from)
    for batch in (shipments.filter(in_first_batch), shipments.filter(~in_first_batch)):
        upsert_into(target_table, batch, SHIPMENT_ORDER)
    return target_table.read()


def _read_staging_and_dimension(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "staged_quotes", "currency_versions")


def _get_latest_staged_day(staged: DataFrame) -> tuple[date, DataFrame]:
    _, latest_date = get_date_bounds(staged)
    return latest_date, staged.filter(F.col("close_date") == date_literal(latest_date))


def _upsert_staged_into_fact(
    spark: SparkSession, folder: str, on_conflict: OnConflict, note: str
) -> DataFrame:
    staged, quotes = read_tables(spark, folder, "staged_quotes", "closing_quotes")
    warehouse = create_seeded_warehouse(spark, fact=quotes)
    report = upsert_quotes(warehouse, staged, on_conflict, explain=True)
    return report.explained.select(*quotes.columns, note)
