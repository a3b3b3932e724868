"""NumPy shingle hashing for a single text. All arithmetic wraps at 64 bits."""

import re
from array import array
from collections.abc import Iterator

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_WHITESPACE = re.compile(rb"\s")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a uint64 permutation in which each output bit depends on every input bit."""
    mixed = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def character_shingles(
    text: str, width: int, block_size: int = 1 << 15
) -> Iterator[np.ndarray]:
    """Yield the ``shingle_hashes`` of the text's code points in blocks of ``block_size``."""
    for start in range(0, max(len(text) - width, 0) + 1, block_size):
        code_points = np.frombuffer(
            text[start : start + block_size + width - 1].encode("utf-32-le"), "<u4"
        )
        yield shingle_hashes(code_points.astype(np.uint64), width)


def shingle_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` tokens. Shorter input gives one hash; empty input gives none."""
    if not len(tokens):
        return tokens
    width = min(width, len(tokens))
    n_shingles = len(tokens) - width + 1
    hashes = tokens[:n_shingles] + np.uint64(width << 32)
    for offset in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes += tokens[offset : offset + n_shingles]
    return mix64(hashes)


def word_hashes(text: bytes, block_size: int = 1 << 17) -> np.ndarray:
    """Lowercase A-Z, split on ASCII whitespace and hash each word.

    Splits about ``block_size`` bytes at a time to limit the memory overhead of per-word objects.
    """
    hashes, start = array("Q"), 0
    while start < len(text):
        delimiter = _WHITESPACE.search(text, start + block_size)
        end = delimiter.end() if delimiter else len(text)
        hashes.extend(map(xxhash.xxh3_64_intdigest, text[start:end].lower().split()))
        start = end
    return np.frombuffer(hashes, np.uint64)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` in ascending order."""
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first]
