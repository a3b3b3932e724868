"""Pass exchange-rate-driven changes in import costs through to resale prices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.rates import (
    is_plausible_rate,
    centered_rolling_median,
    safe_divide,
)
from ratehouse.functions.times import date_literal
from ratehouse.operators.days import get_date_bounds
from ratehouse.reports.costs import cost_at, deduplicate_invoices, with_rates
from ratehouse.reports.rates import filter_valid_quotes
from ratehouse.schemas import MONEY


@dataclass(frozen=True)
class PricingPolicy:
    """Parameters that control repricing.

    ``markup`` is applied to the booked unit cost when a product has no list price.
    ``pass_through`` is the fraction of a relative cost change applied to the price.
    ``smallest_change`` is the minimum relative price change that triggers an update.
    """

    markup: float = 0.30
    pass_through: float = 1.0
    smallest_change: float = 0.01


def filter_rate_spikes(fact: DataFrame) -> DataFrame:
    """Return valid quotes, excluding sell rates far from the currency's rolling median."""
    with_median = filter_valid_quotes(fact).withColumn(
        "nearby", centered_rolling_median(F.col("sell_rate"))
    )
    return with_median.filter(
        is_plausible_rate(F.col("sell_rate"), F.col("nearby"))
    ).drop("nearby")


def update_prices(
    invoices: DataFrame,
    fact: DataFrame,
    price_list: DataFrame | None = None,
    policy: PricingPolicy = PricingPolicy(),
) -> DataFrame:
    """Return each product's old and new resale price as of the latest close date (``priced_on``).

    Invoices are costed twice: at invoice-date rates (``booked_unit_cost``) and at the latest rates
    (``current_unit_cost``). Both use the same foreign currency amounts, so ``cost_change``
    reflects only exchange rate movements. Rate spikes are excluded.

    ``price_list`` has one ``price`` per ``product_id``. ``action`` is ``raise``, ``lower``,
    ``keep``, or ``unpriced`` for a product without a positive costed quantity and cost.
    """
    as_of_date = date_literal(get_date_bounds(fact)[1])
    product_invoices = deduplicate_invoices(invoices, "product_id", "quantity").dropna(
        subset=["product_id"]
    )
    rate_dates = {"booked": F.col("invoice_date"), "current": as_of_date}
    is_costed = cost_at("booked").isNotNull() & F.col("quantity").isNotNull()
    products = (
        with_rates(product_invoices, filter_rate_spikes(fact), rate_dates)
        .groupBy("product_id")
        .agg(
            F.zeroifnull(F.sum(F.when(is_costed, F.col("quantity")))).alias("quantity"),
            *(
                F.sum(F.when(is_costed, cost_at(label))).alias(label)
                for label in rate_dates
            ),
        )
    )
    if price_list is None:
        products = products.withColumn("price", F.lit(None).cast(MONEY))
    else:
        products = products.join(
            price_list.select("product_id", "price"), "product_id", "left"
        )

    is_priceable = (
        (F.col("quantity") > 0) & (F.col("booked") > 0) & (F.col("current") > 0)
    )
    booked_unit_cost = F.when(is_priceable, safe_divide("booked", "quantity"))
    cost_change = F.when(is_priceable, safe_divide("current", "booked") - 1)
    old_price = F.coalesce(
        "price", (booked_unit_cost * (1 + policy.markup)).cast(MONEY)
    )
    return products.select(
        "product_id",
        as_of_date.alias("priced_on"),
        "quantity",
        booked_unit_cost.alias("booked_unit_cost"),
        F.when(is_priceable, safe_divide("current", "quantity")).alias(
            "current_unit_cost"
        ),
        *_build_repricing_columns(old_price, cost_change, policy),
    )


def update_price_list(
    price_list: DataFrame,
    invoices: DataFrame,
    fact: DataFrame,
    policy: PricingPolicy = PricingPolicy(),
) -> DataFrame:
    """Adjust each list price for the exchange-rate-driven cost change since ``priced_on``.

    Purchases are costed at the ``priced_on`` rates and at the latest rates, which weights each
    currency by its share of the product's purchases. Credit notes and rate spikes are excluded.
    A product with no positive price, or no purchase with both rates, is marked ``unpriced`` and
    left unchanged. ``new_priced_on`` advances only when the price changes, so small changes
    accumulate until they reach the threshold.
    """
    as_of_date = date_literal(get_date_bounds(fact)[1])
    purchase_totals = (
        deduplicate_invoices(invoices, "product_id")
        .filter(F.col("amount") > 0)
        .groupBy("product_id", "currency_code")
        .agg(F.sum("amount").alias("amount"))
        .join(price_list.filter(F.col("price") > 0), "product_id")
    )
    rate_dates = {"listed": F.col("priced_on"), "current": as_of_date}
    cost_changes = (
        with_rates(purchase_totals, filter_rate_spikes(fact), rate_dates)
        .filter(cost_at("listed").isNotNull())
        .groupBy("product_id")
        .agg(
            (
                safe_divide(F.sum(cost_at("current")), F.sum(cost_at("listed"))) - 1
            ).alias("change")
        )
    )
    price_changed = F.col("new_price") != F.col("old_price")
    return (
        price_list.join(cost_changes, "product_id", "left")
        .select(
            "product_id",
            "priced_on",
            *_build_repricing_columns(F.col("price"), F.col("change"), policy),
        )
        .withColumn(
            "new_priced_on",
            F.when(price_changed, as_of_date).otherwise(F.col("priced_on")),
        )
    )


def _build_repricing_columns(
    old_price: Column, cost_change: Column, policy: PricingPolicy
) -> list[Column]:
    price_change = policy.pass_through * cost_change
    new_price = F.when(
        F.abs(price_change) >= policy.smallest_change,
        (old_price * (1 + price_change)).cast(MONEY),
    ).otherwise(old_price)
    action = (
        F.when(cost_change.isNull(), "unpriced")
        .when(new_price > old_price, "raise")
        .when(new_price < old_price, "lower")
        .otherwise("keep")
    )
    return [
        cost_change.alias("cost_change"),
        old_price.cast(MONEY).alias("old_price"),
        new_price.cast(MONEY).alias("new_price"),
        action.alias("action"),
    ]
