"""Consistency checks across the staging, dimension and fact tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import currency_date_window
from ratehouse.functions.text import strip
from ratehouse.functions.times import explode_date_range
from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.days import filter_to_matching_dates
from ratehouse.operators.joins import as_of_join
from ratehouse.operators.upsert import deduplicate_by_key
from ratehouse.operators.validity import build_validity_intervals
from ratehouse.schemas import NAME_COLUMNS, QUOTE_KEY, RATE_COLUMNS
from ratehouse.warehouse.currencies import CURRENCY, with_currency

_FRIDAY = 4


def compute_load_audit_counts(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the rows a load drops, sends to the dimension, inserts and updates per staged date."""
    key_counts = (
        staged.groupBy(*QUOTE_KEY, *(strip(name) for name in NAME_COLUMNS))
        .agg(F.count("*").alias("rows"))
        .groupBy(*QUOTE_KEY)
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("names"))
    )
    existing_keys = filter_to_matching_dates(fact, staged).select(
        *QUOTE_KEY, F.lit(True).alias("stored")
    )
    has_key = all_not_null(QUOTE_KEY)
    row_count = F.col("rows")
    return (
        key_counts.join(existing_keys, list(QUOTE_KEY), "left")
        .groupBy("close_date")
        .agg(
            F.sum(row_count).alias("staged_rows"),
            F.sum(F.when(has_key, 0).otherwise(row_count)).alias("dropped_rows"),
            F.sum(F.when(has_key, row_count).otherwise(0)).alias("fact_rows"),
            F.sum(F.when(has_key, F.col("names")).otherwise(0)).alias("dimension_rows"),
            F.count_if(has_key & F.col("stored").isNull()).alias("inserted_keys"),
            F.count("stored").alias("updated_keys"),
        )
    )


def reconcile(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between staging and fact, for dates present in both.

    ``only_fact`` marks keys omitted from a redelivered file. These are removed from staging but
    remain in the fact table.
    """
    valid_staged = staged.filter(all_not_null(QUOTE_KEY)).select(
        *QUOTE_KEY, *RATE_COLUMNS, "seq"
    )

    def select_rates_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*QUOTE_KEY, F.struct(*RATE_COLUMNS).alias(alias))

    latest_staged = deduplicate_by_key(
        filter_to_matching_dates(valid_staged, fact), QUOTE_KEY, ["seq"]
    )
    staged_rates = F.col("staged")
    fact_rates = F.col("fact")
    status = F.when(fact_rates.isNull(), "only_staged").when(
        staged_rates.isNull(), "only_fact"
    )
    mismatch_count = sum(
        (~staged_rates[name].eqNullSafe(fact_rates[name])).cast("int")
        for name in RATE_COLUMNS
    )
    return (
        select_rates_struct(latest_staged, "staged")
        .join(
            select_rates_struct(filter_to_matching_dates(fact, valid_staged), "fact"),
            list(QUOTE_KEY),
            "full",
        )
        .filter(~staged_rates.eqNullSafe(fact_rates))
        .select(
            *QUOTE_KEY,
            status.otherwise("different").alias("status"),
            F.when(status.isNull(), mismatch_count).alias("differing_rates"),
            staged_rates["sell_rate"].alias("staged_sell_rate"),
            fact_rates["sell_rate"].alias("fact_sell_rate"),
        )
    )


def check_completeness(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compare expected and loaded currency counts for each weekday and any other date with rows.

    The expected count is a running sum over validity interval boundaries, which avoids exploding
    each currency into daily rows. The window has one row per date.
    """
    boundary_deltas = F.array(
        F.struct(F.col("first_day").alias("close_date"), F.lit(1).alias("step")),
        F.struct(
            F.date_add("last_day", 1).alias("close_date"), F.lit(-1).alias("step")
        ),
    )
    validity_events = (
        build_validity_intervals(dimension, CURRENCY.only())
        .select(F.inline(boundary_deltas))
        .dropna()
    )
    loaded_quotes = with_currency(fact.select(*QUOTE_KEY), dimension, "currency_id")
    date_bounds = fact.agg(
        F.min("close_date").alias("first"), F.max("close_date").alias("last")
    )
    calendar = date_bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias("close_date"),
        F.lit(True).alias("in_span"),
    )
    daily_counts = (
        loaded_quotes.unionByName(validity_events, allowMissingColumns=True)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("close_date")
        .agg(
            F.count("currency_code").alias("loaded_codes"),
            F.count("currency_id").alias("matched"),
            F.sum("step").alias("step"),
            F.bool_or("in_span").alias("in_span"),
        )
    )
    expected_count = F.zeroifnull(F.sum("step").over(Window.orderBy("close_date")))
    is_weekday = F.weekday("close_date") <= _FRIDAY
    return (
        daily_counts.withColumn("expected_codes", expected_count)
        .filter(F.col("in_span") & (is_weekday | (F.col("loaded_codes") > 0)))
        .select(
            "close_date",
            "expected_codes",
            "loaded_codes",
            (F.col("expected_codes") - F.col("matched")).alias("missing_codes"),
            (F.col("loaded_codes") - F.col("matched")).alias("unexpected_codes"),
        )
    )


def find_orphans(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count quotes with no dimension version valid on their date, by currency and ``reason``."""
    first_version_dates = dimension.groupBy("currency_code").agg(
        F.min("valid_from").alias("first_start")
    )
    reason = (
        F.when(F.col("first_start").isNull(), "unknown_code")
        .when(F.col("close_date") < F.col("first_start"), "before_first_version")
        .otherwise("uncovered_day")
    )
    return (
        with_currency(fact.select(*QUOTE_KEY), dimension, "currency_id")
        .filter(F.col("currency_id").isNull())
        .join(first_version_dates, "currency_code", "left")
        .groupBy("currency_code", reason.alias("reason"))
        .agg(
            F.count("*").alias("orphan_rows"),
            F.min("close_date").alias("first_date"),
            F.max("close_date").alias("last_date"),
        )
    )


def count_quotes_per_version(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Add ``quote_count`` to each version: the fact rows for its code within its validity interval.

    Subtracting two running counts avoids a range join between versions and quotes.
    """
    running_counts = fact.select(
        *QUOTE_KEY, F.count("*").over(currency_date_window()).alias("quotes")
    )
    as_of_dates = {
        "before": F.date_sub("valid_from", 1),
        "until": F.coalesce("valid_to", F.lit(date.max)),
    }
    versions_with_counts = as_of_join(
        dimension, running_counts, ["currency_code"], "close_date", as_of_dates
    )
    quote_count = F.zeroifnull("until.quotes") - F.zeroifnull("before.quotes")
    return versions_with_counts.select(
        *dimension.columns, F.greatest(quote_count, F.lit(0)).alias("quote_count")
    )
