"""Exchange rate risk reports for unpaid invoices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import is_plausible_rate
from ratehouse.functions.times import date_literal
from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.days import get_date_bounds
from ratehouse.reports.costs import cost_at, deduplicate_invoices, total, with_rates
from ratehouse.reports.moves import relative_change, with_previous_rate
from ratehouse.reports.rates import latest_close_date


def is_open_on(day: Column) -> Column:
    """Return whether an invoice was issued and still unpaid at the end of ``day``."""
    paid_date = F.col("paid_date")
    return (F.col("invoice_date") <= day) & (paid_date.isNull() | (paid_date > day))


def revalue_at_month_ends(invoices: DataFrame, fact: DataFrame) -> DataFrame:
    """Value open invoices at their booked and month-end rates, per month end and currency."""
    month_ends = fact.agg(F.collect_set(F.last_day("close_date"))).scalar()
    open_invoices = (
        deduplicate_invoices(invoices, "paid_date")
        .filter(all_not_null(["amount", "currency_code"]))
        .withColumn("month_ends", month_ends)
        .withColumn("month_end", F.explode(F.filter("month_ends", is_open_on)))
    )
    as_of_dates = {"invoiced": F.col("invoice_date"), "revalued": F.col("month_end")}
    return (
        with_rates(open_invoices, fact, as_of_dates)
        .filter(F.col("invoiced.sell_rate").isNotNull())
        .groupBy("month_end", "currency_code")
        .agg(
            F.count("*").alias("invoice_count"),
            total("amount").alias("open_amount"),
            total(cost_at("invoiced")).alias("invoiced_cost"),
            total(cost_at("revalued")).alias("revalued_cost"),
        )
        .withColumn("unrealized_gain", F.col("invoiced_cost") - F.col("revalued_cost"))
    )


def age_open_invoices(
    invoices: DataFrame, fact: DataFrame, age_thresholds: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Total open invoices by currency and aging bucket, at booked and latest rates.

    The report is as of the latest date in the fact table. An invoice's bucket is the highest of
    ``age_thresholds`` that its age in days has reached, or 0 if none. Invoices with no amount or
    no rate as of their invoice date are counted in ``unpriced_count``.
    """
    report_date = F.col("today")
    age_days = F.datediff(report_date, "invoice_date")
    age_bucket = F.greatest(
        F.lit(0),
        *(F.when(age_days >= threshold, threshold) for threshold in age_thresholds)
    )
    open_invoices = (
        deduplicate_invoices(invoices, "paid_date")
        .withColumn("today", date_literal(get_date_bounds(fact)[1]))
        .filter(is_open_on(report_date))
    )
    is_priced = cost_at("invoiced").isNotNull()
    return (
        with_rates(
            open_invoices,
            fact,
            {"invoiced": F.col("invoice_date"), "current": report_date},
        )
        .groupBy("currency_code", age_bucket.alias("age_from_days"))
        .agg(
            F.count("*").alias("invoice_count"),
            F.count_if(~is_priced).alias("unpriced_count"),
            total("amount").alias("open_amount"),
            total(cost_at("invoiced")).alias("invoiced_cost"),
            total(F.when(is_priced, cost_at("current"))).alias("current_cost"),
        )
    )


def value_at_risk(
    invoices: DataFrame, fact: DataFrame, confidence_levels: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute one-day value at risk and expected shortfall using historical simulation.

    Each past day's rate changes are applied to the invoices open on the latest date in the fact
    table. The ranking window has one row per date.
    """
    open_amounts = (
        deduplicate_invoices(invoices.filter(is_open_on(latest_close_date(fact))))
        .groupBy("currency_code")
        .agg(F.sum("amount").cast("double").alias("open_amount"))
    )
    rate = F.col("sell_rate")
    latest_rate = F.max_by(rate, "close_date").over(Window.partitionBy("currency_code"))
    loss = F.col("open_amount") * F.col("latest_rate") * relative_change()
    scenarios = (
        with_previous_rate(fact)
        .withColumn("latest_rate", latest_rate.cast("double"))
        .filter(is_plausible_rate(rate, F.col("previous_rate")))
        .join(open_amounts, "currency_code", "left")
        .groupBy("close_date")
        .agg(F.zeroifnull(F.sum(loss)).alias("loss"))
    )
    loss_window = Window.orderBy("loss")
    unbounded_window = loss_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        scenarios.withColumn("position", F.row_number().over(loss_window))
        .withColumn("scenario_count", F.count("*").over(unbounded_window))
        .withColumn("confidence", F.explode(F.lit(list(confidence_levels))))
        .filter(
            100 * F.col("position") >= F.col("confidence") * F.col("scenario_count")
        )
        .groupBy("confidence", "scenario_count")
        .agg(
            F.min("loss").alias("value_at_risk"),
            F.avg("loss").alias("expected_shortfall"),
        )
    )
