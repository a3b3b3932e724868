"""Document fingerprints as FracMinHash sketches (Broder, 1997; Irber et al., 2022).

A sketch is the sorted array of all shingle hashes in the lowest ``fraction`` of the hash range.
Whether a shingle is retained depends only on its hash, so sketches grow with text length, merge
by union, and support containment queries even when one text is a thousand times longer.

A text too short to retain any hash gets a negative placeholder: the bitwise complement of its
minimum hash. This distinguishes short texts and is dropped when merged with retained hashes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.binding import let
from ratehouse.llm.batches import add_columns
from ratehouse.llm.columns import sanitize_text
from ratehouse.llm.hashing import character_shingles, sorted_unique

_HASH_BITS = 60


def with_sketch(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    fraction: float = 1 / 32,
    shingle_chars: int = 12,
) -> DataFrame:
    """Add ``output_col`` with a sketch of the text's shingles of ``shingle_chars`` code points.

    Shorter texts are treated as one shingle. Only null or empty texts produce an empty sketch.
    Identical texts produce identical sketches.
    """
    return with_sketches(docs, {output_col: text_col}, fraction, shingle_chars)


def with_sketches(
    docs: DataFrame,
    text_cols: dict[str, str],
    fraction: float = 1 / 32,
    shingle_chars: int = 12,
) -> DataFrame:
    """Sketch several columns in one pass; ``text_cols`` maps output names to text columns."""
    threshold = _threshold(fraction)

    def sample_hashes(hashes: np.ndarray) -> np.ndarray:
        retained = hashes[hashes < threshold]
        return retained if len(retained) else np.sort(hashes)[:1]

    def compute_sketch(text: str) -> np.ndarray:
        blocks = character_shingles(text, shingle_chars)
        merged = np.concatenate(
            [sample_hashes(block >> np.uint64(64 - _HASH_BITS)) for block in blocks]
        )
        hashes = sorted_unique(sample_hashes(merged)).astype(np.int64)
        return np.where(hashes < threshold, hashes, ~hashes)

    return add_columns(
        docs,
        [sanitize_text(text_col) for text_col in text_cols.values()],
        lambda *values: tuple(map(compute_sketch, values)),
        ", ".join(f"`{name}` array<long>" for name in text_cols),
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of both texts' shingles."""
    return _as_sketch(F.array_union(left, right))


def downsample_sketch(sketch: Column, fraction: float) -> Column:
    """Return the sketch that the same text would produce at a smaller ``fraction``."""

    def retain_or_complement(value: Column) -> Column:
        return F.when(value < _threshold(fraction), value).otherwise(
            F.bitwise_not(value)
        )

    return _as_sketch(F.transform(sketch, retain_or_complement))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if the query retains none."""
    return let(
        _retained_hashes(query),
        lambda sample: F.try_divide(
            F.size(F.array_intersect(sample, reference)), F.size(sample)
        ),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity. Identical sketches return 1, even if they are empty."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(F.array_intersect(left, right)),
        lambda n_shared: F.coalesce(
            F.try_divide(n_shared, total_size - n_shared), F.lit(1.0)
        ),
    )


def sketch_to_text(sketch: Column) -> Column:
    """Format a sketch as space-separated hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), " ")


def _retained_hashes(hashes: Column) -> Column:
    return F.filter(hashes, lambda value: value >= 0)


def _as_sketch(hashes: Column) -> Column:
    """Return the sorted retained hashes, or the minimum hash's placeholder if there are none."""
    return let(
        F.sort_array(hashes),
        lambda ordered: F.array_union(
            _retained_hashes(ordered), F.slice(ordered, -1, 1)
        ),
    )


def _threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    return int(fraction * 2**_HASH_BITS)
