"""Track currency lineage across symbol and code changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.functions.rates import safe_divide
from ratehouse.functions.text import strip
from ratehouse.operators.components import component_roots, link_by_shared_value
from ratehouse.operators.joins import null_safe_join
from ratehouse.operators.upsert import deduplicate_by_key
from ratehouse.reports.rates import filter_valid_quotes
from ratehouse.schemas import QUOTE_KEY


def find_families(dimension: DataFrame) -> DataFrame:
    """Group currency codes into families: connected components of codes that ever shared a symbol.

    ``family_code`` is the family's lowest code and ``family_size`` is its number of codes.
    """
    versions = dimension.filter(F.col("currency_code").isNotNull())
    symbols = versions.withColumn("symbol", F.nullif(strip("symbol"), F.lit("")))
    roots = component_roots(link_by_shared_value(symbols, "currency_code", "symbol"))
    non_root_counts = roots.groupBy(F.col("root").alias("family_code")).agg(
        F.count("*").alias("relatives")
    )
    members = (
        versions.select("currency_code")
        .distinct()
        .join(roots.withColumnRenamed("node", "currency_code"), "currency_code", "left")
        .select(
            "currency_code", F.coalesce("root", "currency_code").alias("family_code")
        )
    )
    return null_safe_join(members, non_root_counts, ["family_code"]).select(
        "currency_code",
        "family_code",
        (F.zeroifnull("relatives") + 1).alias("family_size"),
    )


def build_family_rate_series(fact: DataFrame, families: DataFrame) -> DataFrame:
    """Return one sell rate per family and date, using the currency code active on that date.

    A code permanently supersedes the active code on its first quote date, unless its quotes end
    before the active code's do. Ties on first quote date are broken by latest last quote date, then
    by highest code. Dates with no quote for the active code are omitted. A code missing from
    ``families`` is treated as its own family.

    ``chained_rate`` is ``sell_rate`` times ``link_factor``, in the units of the family's first
    code. Each transition chain-links the successor's first rate to its predecessor's latest rate
    on or before that date.
    """
    quotes = filter_valid_quotes(fact).select(*QUOTE_KEY, "sell_rate")
    close_date = F.col("close_date")
    code = F.col("currency_code")
    transition_date = F.col("handover")
    # Each family partition has one row per date, or two on a transition date.
    family_window = Window.partitionBy("family_code").orderBy(
        close_date, "first_quoted"
    )
    link_ratio = F.when(
        code != F.lag(code).over(family_window),
        safe_divide(F.lag("sell_rate").over(family_window), "sell_rate"),
    )
    return (
        quotes.join(_build_code_validity_periods(quotes, families), "currency_code")
        .filter(transition_date.isNull() | (close_date <= transition_date))
        .withColumn("link", link_ratio.otherwise(1.0))
        .withColumn("link_factor", F.product("link").over(family_window))
        .filter(~close_date.eqNullSafe(transition_date))
        .select("family_code", *QUOTE_KEY, "sell_rate", "link_factor")
        .withColumn("chained_rate", F.col("sell_rate") * F.col("link_factor"))
    )


def _build_code_validity_periods(quotes: DataFrame, families: DataFrame) -> DataFrame:
    """Return each family's successive active codes, valid from ``first_quoted`` to ``handover``."""
    date_ranges = (
        quotes.groupBy("currency_code")
        .agg(
            F.min("close_date").alias("first_quoted"),
            F.max("close_date").alias("last_quoted"),
        )
        .join(families.select("currency_code", "family_code"), "currency_code", "left")
        .withColumn("family_code", F.coalesce("family_code", "currency_code"))
    )
    family_window = Window.partitionBy("family_code").orderBy("first_quoted")
    return (
        deduplicate_by_key(
            date_ranges,
            ["family_code", "first_quoted"],
            ["last_quoted", "currency_code"],
        )
        .withColumn(
            "outlasts", F.col("last_quoted") == F.max("last_quoted").over(family_window)
        )
        .filter("outlasts")
        .withColumn("handover", F.lead("first_quoted").over(family_window))
    )
