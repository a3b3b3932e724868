"""Home currency costs of foreign invoices and the impact of exchange rate changes.

The rate for a date is the currency's latest valid sell rate on or before that date. Each invoice
is rounded to cents before aggregation to match accounting practice.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.rates import all_positive, home_cost, safe_divide, to_dollars
from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.joins import as_of_join
from ratehouse.operators.upsert import deduplicate_by_key
from ratehouse.reports.rates import filter_valid_quotes
from ratehouse.schemas import MONEY, QUOTE_KEY
from ratehouse.warehouse.currencies import with_currency

INVOICE_COLUMNS = ("invoice_id", "currency_code", "invoice_date", "amount")


def deduplicate_invoices(invoices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per invoice.

    Rows with the same ID are exact duplicates, so comparing the selected columns is sufficient.
    """
    return invoices.select(*INVOICE_COLUMNS, *extra_columns).distinct()


def with_rates(
    df: DataFrame, fact: DataFrame, as_of_dates: Mapping[str, Column]
) -> DataFrame:
    """Add a struct of the effective ``rate_date`` and ``sell_rate`` for each of ``as_of_dates``."""
    rates = filter_valid_quotes(fact).select(
        *QUOTE_KEY, F.col("close_date").alias("rate_date"), "sell_rate"
    )
    return as_of_join(df, rates, ["currency_code"], "close_date", as_of_dates)


def cost_at(rate_column: str) -> Column:
    """Return the invoice's home currency cost using a rate struct added by :func:`with_rates`."""
    return home_cost(F.col("amount"), F.col(rate_column)["sell_rate"])


def total(amount: Column | str) -> Column:
    """Sum ``amount`` and cast the result to ``MONEY``."""
    return F.sum(amount).cast(MONEY)


def get_top_currencies(invoices: DataFrame, top_n: int = 3) -> list[int]:
    """Return the ``top_n`` currency codes by invoice count, breaking ties by lowest code."""
    by_currency = invoices.dropna(subset=["currency_code"]).groupBy("currency_code")
    ranked = by_currency.agg(F.count_distinct("invoice_id").alias("invoices")).orderBy(
        F.desc("invoices"), "currency_code"
    )
    return [row.currency_code for row in ranked.take(top_n)]


def compute_invoice_costs(invoices: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each invoice with its invoice date rate and ``home_cost`` (null if no rate exists)."""
    invoices_with_rates = with_rates(
        deduplicate_invoices(invoices), fact, {"invoiced": F.col("invoice_date")}
    )
    return invoices_with_rates.select(
        *INVOICE_COLUMNS,
        "invoiced.*",
        cost_at("invoiced").cast(MONEY).alias("home_cost"),
    )


def convert_to_dollars(
    invoices: DataFrame, fact: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Convert each invoice to dollars using the latest parity as of its invoice date.

    The conversion uses the currency type in effect on the date of that parity quote.
    """
    quotes_with_type = with_currency(
        fact.filter(all_positive("sell_parity")), dimension, "currency_type"
    )
    parity = F.struct(
        F.col("close_date").alias("rate_date"), "sell_parity", "currency_type"
    )
    invoices_with_parity = as_of_join(
        deduplicate_invoices(invoices),
        quotes_with_type.select(*QUOTE_KEY, parity.alias("parity")),
        ["currency_code"],
        "close_date",
        {"invoiced": F.col("invoice_date")},
    )
    return (
        invoices_with_parity.select("invoice_id", "amount", "invoiced.parity.*")
        .withColumn("dollar_amount", to_dollars(F.col("amount"), F.col("sell_parity")))
        .drop("amount")
    )


def compute_realized_gains(invoices: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute realized FX gains between invoice and payment, per currency and payment month."""
    paid_invoices = deduplicate_invoices(invoices, "paid_date").dropna()
    as_of_dates = {"invoiced": F.col("invoice_date"), "paid": F.col("paid_date")}
    return (
        with_rates(paid_invoices, fact, as_of_dates)
        .filter(all_not_null(["invoiced.sell_rate", "paid.sell_rate"]))
        .groupBy("currency_code", F.trunc("paid_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("invoice_count"),
            total(cost_at("invoiced")).alias("invoiced_cost"),
            total(cost_at("paid")).alias("paid_cost"),
        )
        .withColumn("exchange_gain", F.col("invoiced_cost") - F.col("paid_cost"))
    )


def compute_product_costs(invoices: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute each product's monthly cost and the ``exchange_effect`` of that month's rate changes.

    ``base_cost`` is the cost of the same invoices at the previous month-end rate.
    """
    month_start = F.trunc("invoice_date", "month")
    product_invoices = deduplicate_invoices(invoices, "product_id", "quantity").dropna()
    as_of_dates = {
        "invoiced": F.col("invoice_date"),
        "base": F.date_sub(month_start, 1),
    }
    return (
        with_rates(product_invoices, fact, as_of_dates)
        .filter(all_not_null(["invoiced.sell_rate", "base.sell_rate"]))
        .groupBy("product_id", month_start.alias("month_start"))
        .agg(
            F.sum("quantity").alias("quantity"),
            total(cost_at("invoiced")).alias("home_cost"),
            total(cost_at("base")).alias("base_cost"),
        )
        .withColumn("exchange_effect", F.col("home_cost") - F.col("base_cost"))
        .withColumn(
            "unit_cost",
            F.when(F.col("quantity") > 0, safe_divide("home_cost", "quantity")),
        )
    )


def compute_correction_impact(
    invoices: DataFrame, fact: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return invoices whose cost would change if ``staged`` were upserted into the fact table."""
    max_invoice_date = invoices.agg(F.max("invoice_date")).scalar()
    relevant_quotes = staged.filter(
        all_not_null(QUOTE_KEY) & (F.col("close_date") <= max_invoice_date)
    )
    corrections = deduplicate_by_key(
        relevant_quotes.select(
            *QUOTE_KEY, "seq", F.col("sell_rate").alias("staged_rate")
        ),
        QUOTE_KEY,
        ["seq"],
    )
    old_rate = F.col("sell_rate")
    new_rate = F.when(F.col("seq").isNull(), old_rate).otherwise(F.col("staged_rate"))
    old_and_new_rates = fact.join(corrections, list(QUOTE_KEY), "full").select(
        *QUOTE_KEY,
        F.when(old_rate > 0, old_rate).alias("old_rate"),
        F.when(new_rate > 0, new_rate).alias("new_rate"),
    )
    invoices_with_rates = as_of_join(
        deduplicate_invoices(invoices),
        old_and_new_rates,
        ["currency_code"],
        "close_date",
        {"rates": F.col("invoice_date")},
    )
    old_cost, new_cost = (
        home_cost(F.col("amount"), F.col("rates")[rate_field]).cast(MONEY)
        for rate_field in ("old_rate", "new_rate")
    )
    return invoices_with_rates.filter(~old_cost.eqNullSafe(new_cost)).select(
        "invoice_id",
        "rates.*",
        old_cost.alias("old_cost"),
        new_cost.alias("new_cost"),
        (new_cost - old_cost).alias("cost_change"),
    )
