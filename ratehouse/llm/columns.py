"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<long>`` from one JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def bucket_index(key: Column, bounds: Sequence[int]) -> Column:
    """Count the sorted ``bounds`` below ``key`` using binary search. Return 0 for a null key."""
    sorted_bounds = long_array(bounds)
    steps = long_array([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        candidate = (index + step).cast("int")
        return F.when(F.get(sorted_bounds, candidate - 1) < key, candidate).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)
