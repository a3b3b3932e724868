"""Exchange rate reports: closing, latest, forward-filled and cross rates, and spreads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.rates import all_positive, currency_date_window, to_dollars
from ratehouse.functions.text import strip
from ratehouse.functions.times import date_literal, explode_date_range
from ratehouse.operators.upsert import deduplicate_by_key
from ratehouse.schemas import FACT, NAME_COLUMNS, QUOTE_KEY, RATE_COLUMNS
from ratehouse.warehouse.currencies import with_currency, with_current_currency


def filter_valid_quotes(fact: DataFrame) -> DataFrame:
    """Return the quotes with a positive sell rate."""
    return fact.filter(all_positive("sell_rate"))


def latest_close_date(fact: DataFrame) -> Column:
    """Return the fact table's latest close date as a scalar subquery."""
    return fact.agg(F.max("close_date")).scalar()


def get_closing_rates(staged: DataFrame, close_date: date) -> DataFrame:
    """Return each currency's latest staged row for ``close_date``, with a ``staged_rows`` count."""
    daily_quotes = staged.filter(
        F.col("close_date") == date_literal(close_date)
    ).dropna(subset=["currency_code"])
    return deduplicate_by_key(daily_quotes, QUOTE_KEY, ["seq"]).select(
        *FACT.names,
        *(strip(name).alias(name) for name in NAME_COLUMNS),
        F.col("row_count").alias("staged_rows"),
    )


def enrich_quotes(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the point-in-time currency ID, type and symbol, and the current symbol, to each quote."""
    quotes = fact.select(*QUOTE_KEY, *RATE_COLUMNS)
    enriched_quotes = with_currency(quotes, dimension, "currency_id", *NAME_COLUMNS)
    symbol_lookup = dimension.withColumnRenamed("symbol", "current_symbol")
    return with_current_currency(enriched_quotes, symbol_lookup, "current_symbol")


def get_latest_rates(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each currency's latest valid quote with its current type and symbol.

    ``age_days`` is measured against the fact table's latest close date.
    """
    quotes = filter_valid_quotes(fact).select(*QUOTE_KEY, *RATE_COLUMNS)
    latest_quotes = deduplicate_by_key(quotes, ["currency_code"], ["close_date"])
    return with_current_currency(latest_quotes, dimension, *NAME_COLUMNS).select(
        "currency_code",
        "close_date",
        *RATE_COLUMNS,
        F.datediff(latest_close_date(fact), "close_date").alias("age_days"),
        *NAME_COLUMNS,
    )


def forward_fill_rates(fact: DataFrame) -> DataFrame:
    """Forward-fill daily rates from each currency's first quote to the fact table's latest date."""
    day_before_next_quote = F.date_sub(
        F.lead("close_date").over(currency_date_window()), 1
    )
    intervals = filter_valid_quotes(fact).withColumn(
        "last_day", F.coalesce(day_before_next_quote, latest_close_date(fact))
    )
    daily_rates = intervals.select(
        "currency_code",
        explode_date_range(F.col("close_date"), F.col("last_day")).alias(
            "calendar_date"
        ),
        F.col("close_date").alias("rate_date"),
        "buy_rate",
        "sell_rate",
    )
    return daily_rates.withColumn("age_days", F.datediff("calendar_date", "rate_date"))


def compute_cross_rates(
    fact: DataFrame, dimension: DataFrame, target_codes: Sequence[int]
) -> DataFrame:
    """Compute each quote's ``cross_rate`` via the dollar, in target units per quoted unit."""

    def compute_dollar_values(quotes: DataFrame, versions: DataFrame) -> DataFrame:
        quotes_with_type = with_currency(
            quotes.filter(all_positive("sell_parity")), versions, "currency_type"
        )
        dollars_per_unit = to_dollars(F.lit(1), F.col("sell_parity"))
        return quotes_with_type.select(
            *QUOTE_KEY, dollars_per_unit.alias("dollars")
        ).dropna()

    is_target = F.col("currency_code").isin(list(target_codes))
    # Small enough to broadcast: at most one row per target currency and date.
    target_values = F.broadcast(
        compute_dollar_values(
            fact.filter(is_target), dimension.filter(is_target)
        ).withColumnsRenamed(
            {"currency_code": "target_code", "dollars": "target_dollars"}
        )
    )
    cross_rate = F.col("dollars") / F.col("target_dollars")
    currency_pairs = compute_dollar_values(fact, dimension).join(
        target_values, "close_date"
    )
    return currency_pairs.select(
        *QUOTE_KEY, "target_code", cross_rate.alias("cross_rate")
    )


def roll_up_spreads(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Aggregate the buy-sell spread, relative to the mid rate, by currency type, year and month.

    Subtotals are rolled up from the monthly aggregates, so each quote is aggregated only once.
    """
    buy, sell = F.col("buy_rate"), F.col("sell_rate")
    spread = 2 * (sell - buy).cast("double") / (sell + buy).cast("double")
    quotes = fact.filter(all_positive("buy_rate", "sell_rate"))
    monthly_spreads = (
        with_currency(quotes, dimension, "currency_type")
        .groupBy(
            "currency_type",
            F.year("close_date").alias("close_year"),
            F.month("close_date").alias("close_month"),
        )
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(buy > sell).alias("crossed"),
            F.sum(spread).alias("total"),
            F.max(spread).alias("widest"),
        )
    )
    rollup_columns = ("currency_type", "close_year", "close_month")
    grain = F.get(F.lit(["month", "year", "type", "all"]), F.bit_count(F.grouping_id()))
    measures = {
        "quote_count": F.sum("quotes"),
        "crossed_count": F.sum("crossed"),
        "mean_spread": F.sum("total") / F.sum("quotes"),
        "max_spread": F.max("widest"),
    }
    rollup_df = monthly_spreads.rollup(*rollup_columns).agg(
        grain.alias("grain"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return rollup_df.select("grain", *rollup_columns, *measures)
