"""Deterministic, size-limited sampling of labelled texts for training classifiers."""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 52


def count_labels(examples: DataFrame) -> dict:
    """Return the row count for each ``label``."""
    return dict(examples.groupBy("label").count().collect())


def is_sampled(key_col: str, fraction: Column | float) -> Column:
    """Return a predicate matching about ``fraction`` of the keys, regardless of partitioning."""
    return F.pmod(F.xxhash64(key_col), F.lit(_HASH_RANGE)) < fraction * float(
        _HASH_RANGE
    )


def sample_examples(
    examples: DataFrame,
    label_counts: Mapping,
    quotas: Mapping,
    featurise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Draw a stratified sample of distinct (``text``, ``label``) rows and featurise it.

    About ``quotas[label]`` of the ``label_counts[label]`` rows are sampled per label, with the
    total capped at the sum of the quotas.

    Rows are filtered map-side, so only the sample is shuffled. ``text`` is then replaced by the
    columns that ``featurise`` adds and by ``place``, a hash giving a fixed pseudorandom order.
    """
    fraction = _lookup_by_label(quotas) / _lookup_by_label(label_counts)
    return (
        featurise(
            examples.select("text", "label")
            .filter(is_sampled("text", fraction))
            .distinct()
        )
        .withColumn("place", F.xxhash64(F.md5("text"), "label"))
        .drop("text")
        .orderBy("place")
        .limit(sum(quotas.values()))
    )


def _lookup_by_label(values_by_label: Mapping) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(values_by_label.items())))[
        F.col("label")
    ]
