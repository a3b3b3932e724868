"""Entry points that run the reports against a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.days import get_date_bounds
from ratehouse.reports import costs, lineage, moves, payables, pricing, rates
from ratehouse.sources.snapshot import read_table, read_tables
from ratehouse.warehouse.layout import make_scratch_warehouse

DOLLAR_SYMBOL = "USD"


def closing_rates_for_day(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Return each currency's staged closing rates for ``day``, defaulting to the latest date."""
    staged = read_table(spark, folder, "staged_quotes")
    return rates.get_closing_rates(staged, day or get_date_bounds(staged)[1])


def quotes_with_currency_version(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all quotes enriched with point-in-time currency attributes and the current symbol."""
    enriched_quotes = rates.enrich_quotes(*_read_fact_and_dimension(spark, folder))
    return make_scratch_warehouse(spark).publish("named_quotes", enriched_quotes)


def latest_rates_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each currency's latest valid rates, their age, and its current type and symbol."""
    return rates.get_latest_rates(*_read_fact_and_dimension(spark, folder))


def calendar_filled_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rates per currency, forward-filled across weekends, holidays and gaps."""
    return rates.forward_fill_rates(read_table(spark, folder, "closing_quotes"))


def spread_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the buy-sell spread by currency type, year and month, with subtotals."""
    return rates.roll_up_spreads(*_read_fact_and_dimension(spark, folder))


def cross_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily cross rates against the three most frequently invoiced currencies."""
    target_codes = costs.get_top_currencies(
        read_table(spark, folder, "import_invoices")
    )
    return rates.compute_cross_rates(
        *_read_fact_and_dimension(spark, folder), target_codes
    )


def daily_rate_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each sell rate since the currency's previous quote."""
    return moves.compute_daily_changes(read_table(spark, folder, "closing_quotes"))


def monthly_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each currency's monthly open, high, low, close and mean sell rate."""
    return moves.summarise_months(read_table(spark, folder, "closing_quotes"))


def rolling_rate_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 30-day rolling mean, range and volatility per currency and quote date."""
    return moves.compute_rolling_statistics(read_table(spark, folder, "closing_quotes"))


def top_daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's five largest rate increases and five largest decreases."""
    return moves.find_top_movers(read_table(spark, folder, "closing_quotes"))


def dollar_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation and beta of each currency's sell rate returns to the dollar's."""
    fact, dimension = _read_fact_and_dimension(spark, folder)
    return moves.correlate_with(fact, moves.get_current_code(dimension, DOLLAR_SYMBOL))


def currency_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Group codes that represent the same currency into families."""
    return lineage.find_families(read_table(spark, folder, "currency_versions"))


def family_rate_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a continuous sell rate series per currency family across code changes."""
    fact, dimension = _read_fact_and_dimension(spark, folder)
    return lineage.build_family_rate_series(fact, lineage.find_families(dimension))


def import_costs_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all invoices costed at the latest closing rate as of their invoice date."""
    costed_invoices = costs.compute_invoice_costs(
        *_read_invoices_and_fact(spark, folder)
    )
    return make_scratch_warehouse(spark).publish("costed_invoices", costed_invoices)


def invoices_in_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every invoice to dollars using its currency's parity."""
    invoices = read_table(spark, folder, "import_invoices")
    return costs.convert_to_dollars(invoices, *_read_fact_and_dimension(spark, folder))


def realized_exchange_result(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the FX gain or loss between invoicing and payment, by currency and payment month."""
    return costs.compute_realized_gains(*_read_invoices_and_fact(spark, folder))


def product_cost_exchange_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's monthly unit cost and the cost attributable to rate changes."""
    return costs.compute_product_costs(*_read_invoices_and_fact(spark, folder))


def correction_impact_on_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoices whose cost would change if the staged quotes were loaded."""
    staged = read_table(spark, folder, "staged_quotes")
    return costs.compute_correction_impact(
        *_read_invoices_and_fact(spark, folder), staged
    )


def open_payables_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrealized gain or loss on unpaid invoices at each month end."""
    return payables.revalue_at_month_ends(*_read_invoices_and_fact(spark, folder))


def payables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate unpaid invoices by currency and aging bucket, at booked and current cost."""
    return payables.age_open_invoices(*_read_invoices_and_fact(spark, folder))


def payables_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the one-day value at risk of unpaid invoices at 95% and 99% confidence."""
    return payables.value_at_risk(*_read_invoices_and_fact(spark, folder))


def resale_price_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's resale price before and after exchange rate pass-through."""
    return pricing.update_prices(*_read_invoices_and_fact(spark, folder))


def price_list_update(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust each list price for the exchange-rate-driven cost change since it was set."""
    price_list = read_table(spark, folder, "price_list")
    return pricing.update_price_list(
        price_list, *_read_invoices_and_fact(spark, folder)
    )


def _read_fact_and_dimension(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "closing_quotes", "currency_versions")


def _read_invoices_and_fact(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "import_invoices", "closing_quotes")
