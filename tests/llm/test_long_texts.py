"""Test that block-wise text hashing bounds task memory without changing the result."""

import tracemalloc
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehouse.llm.hashing import character_shingles, shingle_hashes, word_hashes
from ratehouse.llm.language import ngram_features
from tests.llm.corpus import random_text

TEXTS = st.text("abAB é😀\xa0\x1c\t\n\v\f\r", max_size=60)


@settings(deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 12), st.integers(1, 20))
def test_character_shingles_are_independent_of_block_size(text, width, block_size):
    expected = shingle_hashes(np.array([ord(char) for char in text], np.uint64), width)
    assert (
        np.concatenate([*character_shingles(text, width, block_size)]).tolist()
        == expected.tolist()
    )


@settings(deadline=None, derandomize=True)
@given(TEXTS.map(str.encode), st.integers(1, 20))
def test_word_hashes_are_independent_of_block_size(text, block_size):
    expected = [xxhash.xxh3_64_intdigest(word) for word in text.lower().split()]
    assert word_hashes(text, block_size).tolist() == expected


@pytest.mark.parametrize(
    "digest", [ngram_features, lambda text: word_hashes(text.encode())]
)
def test_peak_memory_is_bounded_for_long_text(digest):
    text = random_text(Random(1), 1000) * 500
    tracemalloc.start()
    try:
        digest(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 4 * len(text)
