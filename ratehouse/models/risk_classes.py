"""Cluster currencies into risk classes by volatility and spread."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.rates import all_positive, currency_date_window, safe_divide
from ratehouse.reports.moves import log_return
from ratehouse.session import pin

RISK_FEATURES = ("typical_move", "typical_spread")


def compute_risk_features(fact: DataFrame, min_quotes: int = 20) -> DataFrame:
    """Compute the exact median absolute log return and spread per currency.

    Currencies with fewer than ``min_quotes`` quotes are excluded. A currency has one quote per day,
    so the number of days bounds the memory each median needs.
    """
    spread = safe_divide(F.col("sell_rate") - F.col("buy_rate"), "sell_rate")
    return (
        fact.filter(all_positive("buy_rate", "sell_rate"))
        .withColumn("previous_rate", F.lag("sell_rate").over(currency_date_window()))
        .groupBy("currency_code")
        .agg(
            F.count("*").alias("quotes"),
            F.median(F.abs(log_return())).alias("typical_move"),
            F.median(spread).alias("typical_spread"),
        )
        .filter(F.col("quotes") >= min_quotes)
        .drop("quotes")
    )


def assign_risk_classes(
    features: DataFrame, n_classes: int = 4, seed: int = 1
) -> DataFrame:
    """Add ``cluster_id`` by k-means on the standardised features; 0 is the lowest-risk class."""
    currencies = pin(features)
    stats = currencies.agg(
        F.count("*").alias("currencies"),
        *(
            F.array(
                F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            ).alias(name)
            for name in RISK_FEATURES
        ),
    ).first()
    if not stats.currencies:
        return currencies.withColumn("cluster_id", F.lit(0))

    scaled = {}
    for name in RISK_FEATURES:
        mean, stddev = stats[name]
        scaled[f"scaled_{name}"] = (
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        )
    assembler = VectorAssembler(inputCols=list(scaled), outputCol="features")
    points = assembler.transform(currencies.withColumns(scaled))
    # An outlier can consume a whole initialisation step, and too few steps would lose a cluster.
    model = KMeans(k=n_classes, seed=seed, initSteps=n_classes + 1, maxIter=100).fit(
        points
    )

    risks = [
        (centre.sum(), index) for index, centre in enumerate(model.clusterCenters())
    ]
    rank_by_risk = F.lit([sorted(risks).index(risk) for risk in risks])
    cluster_id = F.get(rank_by_risk, F.col("prediction")).alias("cluster_id")
    return model.transform(points).select(*features.columns, cluster_id)
