"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary classifier over character n-grams predicts each bit
(Dietterich and Bakiri, 1995). A text is assigned the language with the nearest codeword under
loss-weighted decoding (Escalera, Pujol and Radeva, 2008), which tolerates some bit errors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.batches import add_columns
from ratehouse.llm.columns import sanitize_text
from ratehouse.llm.hashing import character_shingles
from ratehouse.llm.sampling import count_labels, sample_examples

UNDETERMINED = "und"

_NGRAM_SIZES = (1, 2, 3, 4)
_NUM_HASH_BUCKETS = np.iinfo(np.uint16).max + 1
_LEARNING_RATE = 0.3
_PACKED_FEATURES_SCHEMA = "slots binary, amounts binary"

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier. ``codewords`` (-1 or 1) and ``reliability`` have shape
    (languages, bits); ``weights`` has shape (n-gram hash buckets, bits)."""

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins to per-language scores that sum to 1."""
        losses = np.logaddexp(0, -self.codewords * margins)
        distances = (self.reliability * losses).sum(axis=1)
        scores = np.exp(distances.min() - distances)
        return scores / scores.sum()


def train_language_model(
    labelled_docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_examples: int = 6000,
    max_bits: int = 31,
    epochs: int = 3,
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` full texts, with an equal quota per language.

    Rows with a null label or no letters are ignored, and duplicate rows count once. If no rows
    remain, the model has no languages.
    """
    examples = labelled_docs.select(
        sanitize_text(text).alias("text"), F.col(label).cast("string").alias("label")
    ).filter(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    features, labels = _collect_sample_features(examples, max_examples)
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    codewords = make_codewords(len(languages), max_bits)
    weights, is_correct = _fit_bit_classifiers(features, codewords[classes], epochs)
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, classes, is_correct)
    reliability = (
        codewords.shape[1] * correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(list(languages), codewords, weights, reliability)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_margin: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

    A text is ambiguous if the top two scores differ by less than ``min_margin``; ties resolve to
    the language that sorts first. If the text is null or has no letters, or the model has no
    languages, the prediction is ``und`` with score 0 and is flagged as ambiguous.
    """

    def predict(value: str) -> tuple:
        if not model.languages or not any(map(str.isalpha, value)):
            return UNDETERMINED, 0.0, None, True
        indices, feature_values = ngram_features(value)
        scores = np.append(
            model.decode(feature_values @ model.weights.take(indices, axis=0)), 0
        )
        best, second = np.argsort(-scores, kind="stable")[:2]
        labels = [*model.languages, None]
        return (
            labels[best],
            scores[best],
            labels[second],
            scores[best] - scores[second] < min_margin,
        )

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return add_columns(docs, [sanitize_text(text)], predict, schema)


def make_codewords(n_languages: int, max_bits: int) -> np.ndarray:
    """Build a code matrix with a row per language and up to ``max_bits`` binary splits as columns.

    Of several seeded random matrices, returns the one with the largest minimum Hamming distance.
    """
    if n_languages < 2:
        return np.ones((n_languages, 0))
    rng = np.random.default_rng(0)

    def sample_codewords() -> np.ndarray:
        splits = set()
        while len(splits) < min(max_bits, 2 ** (n_languages - 1) - 1):
            if -1 in (split := (1, *rng.choice([-1, 1], n_languages - 1))):
                splits.add(split)
        return np.array(sorted(splits), float).T

    pairs = np.triu_indices(n_languages, 1)
    return min(
        (sample_codewords() for _ in range(20)),
        key=lambda code: (code @ code.T)[pairs].max(),
    )


def ngram_features(text: str) -> Features:
    """Return log-scaled hashed n-gram counts as an L2-normalized sparse vector (indices, values)."""
    padded = f" {text.lower()} "
    counts = np.zeros(_NUM_HASH_BUCKETS, np.uint32)
    for size in _NGRAM_SIZES:
        for hashes in character_shingles(padded, size):
            np.add.at(counts, hashes.astype(np.uint16).astype(np.intp), np.uint32(1))
    indices = np.flatnonzero(counts > 0)
    values = np.log1p(counts[indices], dtype=np.float32)
    return indices, values / np.linalg.norm(values)


def _collect_sample_features(
    examples: DataFrame, max_examples: int
) -> tuple[list[Features], list[str]]:
    """Collect sampled features and labels. Each row is at most 256 kB regardless of text length."""
    counts = count_labels(examples)
    if not counts:
        return [], []

    def pack_features(text: str) -> tuple[bytes, bytes]:
        indices, values = ngram_features(text)
        return indices.astype("<u2").tobytes(), values.astype("<f2").tobytes()

    quotas = dict.fromkeys(counts, max(1, max_examples // len(counts)))
    featurise = partial(
        add_columns,
        inputs=["text"],
        compute=pack_features,
        schema=_PACKED_FEATURES_SCHEMA,
    )
    rows = sample_examples(examples, counts, quotas, featurise).collect()
    features = [
        (np.frombuffer(row.slots, "<u2"), np.frombuffer(row.amounts, "<f2"))
        for row in rows
    ]
    return features, [row.label for row in rows]


def _fit_bit_classifiers(
    features: Sequence[Features], targets: np.ndarray, epochs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per column of ``targets`` using AdaGrad.

    Also returns which bits of each example were predicted correctly before first training on it.
    """
    weights = np.zeros((_NUM_HASH_BUCKETS, targets.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-6)
    is_correct = np.zeros(targets.shape)
    for epoch in range(epochs):
        for i, ((indices, values), target) in enumerate(zip(features, targets)):
            margins = target * (values @ weights[indices])
            if epoch == 0:
                is_correct[i] = margins > 0
            neg_grad = np.outer(values, target * np.exp(-np.logaddexp(0, margins)))
            squared_grad_sum[indices] += neg_grad**2
            weights[indices] += (
                _LEARNING_RATE * neg_grad / np.sqrt(squared_grad_sum[indices])
            )
    return weights, is_correct
