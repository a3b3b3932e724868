"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.batches import add_columns
from ratehouse.llm.columns import sanitize_text
from ratehouse.llm.sampling import is_sampled, count_labels, sample_examples
from ratehouse.llm.toxicity_features import (
    STEM_LETTERS,
    Lexicon,
    extract_dense_features,
    normalise_text,
)
from ratehouse.operators.joins import broadcast_if_small, unused_column_name
from ratehouse.session import pin

_FOLDS = 5
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If trained on one class, it has no trees and always predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def join_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = 500_000
) -> DataFrame:
    """Return ``text`` and the highest ``toxic`` label for each labelled document.

    Labels are downsampled to about ``max_labels`` by hashing ``doc_id``. This bounds the training
    cost and, by default, lets the labels be broadcast so that the corpus is not shuffled.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    sampled = valid_labels.filter(
        is_sampled("doc_id", max_labels / max(valid_labels.count(), 1))
    )
    doc_labels = sampled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text")
    return texts.join(broadcast_if_small(doc_labels, sampled.count()), "doc_id").drop(
        "doc_id"
    )


def train_toxicity_model(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 15,
    max_depth: int = 3,
) -> ToxicityModel:
    """Learn a lexicon from all rows, then fit trees and calibration on at most ``max_examples``.

    A label above 0 is toxic, and rows with a null label are ignored. Training features come from
    out-of-fold lexicons, so they reflect how the lexicon performs on unseen text. A quarter of
    the examples are held out for calibration.
    """
    is_toxic = (F.col(label_col).cast("double") > 0).cast("int")
    examples = pin(
        labelled.select(
            sanitize_text(text_col).alias("text"), is_toxic.alias("label")
        ).dropna()
    )
    counts = count_labels(examples)
    total = sum(counts.values())
    prior = counts.get(1, 0) / max(total, 1)
    if len(counts) < 2:
        return ToxicityModel(prior)

    *fold_lexicons, lexicon = _learn_lexicons(examples, max_terms)
    quotas = {
        label: max(1, max_examples * count // total) for label, count in counts.items()
    }
    sample = sample_examples(
        examples, counts, quotas, partial(_featurise_by_fold, fold_lexicons)
    )
    n_partitions = math.ceil(min(total, max_examples) / _EXAMPLES_PER_TASK)
    sample = pin(
        sample.repartition(n_partitions).sortWithinPartitions("label", "place")
    )
    # Use each label's first example for both training and calibration, so neither lacks a class.
    first_positions = [
        position for _, position in sample.groupBy("label").min("place").collect()
    ]
    is_holdout = F.col("place") % 4 == 0
    is_first = F.col("place").isin(first_positions)
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, maxBins=64, seed=0
    )
    gbt_model = gbt.fit(sample.filter(~is_holdout | is_first))
    holdout = _with_margin(
        sample.filter(is_holdout | is_first), gbt_model, "features", "margin"
    )
    calibration = IsotonicRegression(featuresCol="margin").fit(holdout)
    return ToxicityModel(prior, lexicon, gbt_model, calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score"
) -> DataFrame:
    """Add column ``name`` with the toxicity probability. Null text is scored as an empty string."""
    if model.trees is None:
        return docs.withColumn(name, F.lit(model.prior))
    features_col, margin_col, score_col = (
        unused_column_name(docs, hint) for hint in ("features", "margin", "chance")
    )
    lexicon = model.lexicon
    featurised = add_columns(
        docs,
        [sanitize_text(text_col)],
        lambda text: (extract_dense_features(text, lexicon),),
        f"{features_col} array<double>",
    ).withColumn(features_col, array_to_vector(features_col))
    calibration = (
        model.calibration.copy().setFeaturesCol(margin_col).setPredictionCol(score_col)
    )
    scored = calibration.transform(
        _with_margin(featurised, model.trees, features_col, margin_col)
    )
    return scored.withColumn(name, F.col(score_col)).drop(
        features_col, margin_col, score_col
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    score_col = unused_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, name=score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _with_margin(
    df: DataFrame, gbt_model: GBTClassificationModel, features_col: str, margin_col: str
) -> DataFrame:
    margin_model = (
        gbt_model.copy().setFeaturesCol(features_col).setRawPredictionCol(margin_col)
    )
    margins = margin_model.setProbabilityCol("").setPredictionCol("").transform(df)
    return margins.withColumn(margin_col, vector_to_array(margin_col)[1])


def _assign_fold() -> Column:
    return F.pmod(F.hash("text"), F.lit(_FOLDS))


def _featurise_by_fold(lexicons: Sequence[Lexicon], sample: DataFrame) -> DataFrame:
    featurised = add_columns(
        sample,
        ["text", _assign_fold()],
        lambda text, fold: (extract_dense_features(text, lexicons[fold]),),
        "features array<double>",
    )
    return featurised.withColumn("features", array_to_vector("features"))


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by one learned from all examples.

    A term's weight is the smoothed log ratio of its count in toxic texts to the count expected
    from its frequency in clean texts.
    """
    term_counts = pin(_count_term_occurrences(examples))
    toxic_total, clean_total = term_counts.agg(
        *(F.sum(F.col(name)[_FOLDS]) for name in ("toxic", "clean"))
    ).first()
    ratio = ((toxic_total or 0) + 1) / ((clean_total or 0) + 1)

    def term_weight(toxic_count: Column, clean_count: Column) -> Column:
        return F.zeroifnull(F.log(toxic_count / ((clean_count + 1) * ratio + 1)))

    top_terms = (
        term_counts.select(
            "term", F.zip_with("toxic", "clean", term_weight).alias("weights")
        )
        .filter(F.array_max("weights") >= Lexicon.WEAKEST)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        Lexicon({term: weights[fold] for term, weights in top_terms})
        for fold in range(_FOLDS + 1)
    ]


def _count_term_occurrences(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` occurrences per word and stem: excluding each fold, then overall.

    In toxic texts a word counts once per distinct word that follows it. Otherwise a heavily
    duplicated text would make all of its rare words look abusive.
    """
    normalised = add_columns(
        examples, ["text"], lambda text: (normalise_text(text),), "plain string"
    )
    tokenised = normalised.select(
        "label", _assign_fold().alias("fold"), F.split("plain", " ").alias("words")
    )
    words = tokenised.select("*", F.posexplode("words").alias("at", "word")).filter(
        F.col("word") != ""
    )
    toxic = (
        words.filter(F.col("label") == 1)
        .groupBy("label", "word", F.get("words", F.col("at") + 1).alias("next"))
        .agg(F.when(F.min("fold") == F.max("fold"), F.min("fold")).alias("fold"))
    )
    clean = words.filter(F.col("label") == 0)
    word_counts = (
        toxic.select("word", "label", "fold")
        .unionByName(clean.select("word", "label", "fold"))
        .groupBy("word", "label", "fold")
        .count()
    )
    stem = F.when(
        F.length("word") >= STEM_LETTERS,
        F.concat(F.substring("word", 1, STEM_LETTERS), F.lit("*")),
    )

    def count_out_of_fold(label: int) -> Column:
        has_label = F.col("label") == label
        conditions = [
            has_label & ~F.col("fold").eqNullSafe(fold) for fold in range(_FOLDS + 1)
        ]
        return F.array(
            *(F.sum(F.when(cond, F.col("count")).otherwise(0)) for cond in conditions)
        )

    return (
        word_counts.withColumn("term", F.explode(F.array("word", stem)))
        .dropna(subset="term")
        .groupBy("term")
        .agg(count_out_of_fold(1).alias("toxic"), count_out_of_fold(0).alias("clean"))
    )
