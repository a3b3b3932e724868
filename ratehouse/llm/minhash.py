"""b-bit MinHash (Li and König, 2010) text signatures and pairwise similarity checks."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from ratehouse.llm.hashing import mix64, shingle_hashes, sorted_unique, word_hashes

_SHINGLE_BATCH_SIZE = 256
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash and LSH parameters for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their shingles is at least ``percent``.
    With the defaults, the false negative rate at the threshold is about five in a million, caused
    by no shared band or an underestimated similarity. It is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self):
        if self.permutations % 64 or self.bands * self.band_rows > self.permutations:
            raise ValueError(
                "permutations must be a multiple of 64 and enough for all bands"
            )


class MinHasher:
    """Computes MinHash signatures and compares texts by packed signature or full shingle set."""

    def __init__(self, settings: MinHashSettings):
        self.settings = settings
        self.signature_bytes = settings.permutations * settings.bits // 8
        self._salts = mix64(np.arange(settings.permutations, dtype=np.uint64))
        self._multipliers = mix64(self._salts).astype(np.uint32) | np.uint32(1)
        self._planes = np.arange(settings.bits, dtype=np.uint64)[:, None]
        self._chance = 0.5**settings.bits
        threshold = settings.percent / 100
        match_prob = self._chance + (1 - self._chance) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / settings.permutations) / (
            1 - self._chance
        )
        self._lowest_estimate = threshold - _STANDARD_ERRORS * std_error

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a UTF-8 text's word shingles."""
        return sorted_unique(
            shingle_hashes(word_hashes(text), self.settings.shingle_words)
        )

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return each permutation's minimum, rehashed so that its low bits are independent."""
        keys = shingles.astype(np.uint32)[:, None]
        min_hashes = np.full(
            self.settings.permutations, np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            permuted = keys[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return mix64(self._salts + min_hashes)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        bands = self.settings.bands
        rows = self.settings.band_rows
        return minima[: bands * rows].reshape(bands, rows).sum(axis=1).view(np.int64)

    def pack(self, minima: np.ndarray) -> bytes:
        """Pack the low bits of the minima into a signature by bit plane, least significant first."""
        return np.packbits((minima >> self._planes).astype(np.uint8) & 1).tobytes()

    def unpack(self, signatures: Sequence[bytes]) -> np.ndarray:
        words = np.frombuffer(b"".join(signatures), np.uint64)
        return words.reshape(len(signatures), self.settings.bits, -1)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from bit counts, correcting for random collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(others ^ signature, axis=1)
        ).sum(axis=1)
        return (1 - mismatches / self.settings.permutations - self._chance) / (
            1 - self._chance
        )

    def plausible_matches(self, payloads: Sequence[bytes]) -> Callable:
        """Return a matcher that accepts pairs whose signatures may meet the similarity threshold."""
        signatures = self.unpack(
            [payload[: self.signature_bytes] for payload in payloads]
        )

        def find_matches(index: int, candidates: np.ndarray) -> np.ndarray:
            estimates = self.estimate(signatures[index], signatures[candidates])
            return candidates[estimates >= self._lowest_estimate]

        return find_matches

    def confirmed_matches(self, payloads: Sequence[bytes]) -> Callable:
        """Return a matcher that verifies candidate pairs by exact Jaccard similarity.

        Each payload is a packed signature followed by the full shingle set.
        """
        prefilter = self.plausible_matches(payloads)
        sets = [
            np.frombuffer(data, np.uint64, offset=self.signature_bytes)
            for data in payloads
        ]

        def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
            combined = np.sort(np.concatenate((left, right)))
            n_shared = np.count_nonzero(combined[1:] == combined[:-1])
            return 100 * n_shared >= self.settings.percent * (len(combined) - n_shared)

        def find_matches(index: int, candidates: np.ndarray) -> list[int]:
            return [
                other
                for other in prefilter(index, candidates)
                if is_similar(sets[index], sets[other])
            ]

        return find_matches
