"""Column expressions for 64-bit sliding-window SimHash (Charikar, 2002) and multi-index keys.

Bit k of a fingerprint is set if it is set in more than half of the window's word hashes. The 64
counters are packed into a few longs. Subtracting two of their prefix sums gives the counters for
any window, so the cost of a fingerprint is independent of the window size.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratehouse.llm.columns import long_array

BLOCKS, BLOCK_BITS = 4, 16

_WORDS_PER_RUN = 64


@dataclass(frozen=True)
class BitCounters:
    """Packed bit counters for up to ``most_words`` hashes. Long k counts bits k, k + width, ..."""

    most_words: int

    @property
    def _width(self) -> int:
        return 16 if self.most_words < 1 << 14 else 32

    @property
    def _ones(self) -> Column:
        return F.lit(sum(1 << bit for bit in range(0, 64, self._width)))

    def running_totals(self, hashes: Column) -> Column:
        """Return prefix sums, where element i holds the counters for the first i ``hashes``.

        Assumes ``hashes`` is non-empty. Appending copies an array, so the sums are computed in
        small chunks and then flattened.
        """

        def add_hash(totals: Column, word_hash: Column) -> Column:
            def add_bits(total: Column, shift: Column) -> Column:
                return total + F.call_function(
                    "shiftright", word_hash, shift
                ).bitwiseAND(self._ones)

            return F.concat(
                totals, F.array(F.transform(F.element_at(totals, -1), add_bits))
            )

        def add_chunk(chunks: Column, start: Column) -> Column:
            last_total = F.slice(F.element_at(chunks, -1), -1, 1)
            chunk = F.aggregate(
                F.slice(hashes, start, _WORDS_PER_RUN), last_total, add_hash
            )
            return F.concat(chunks, F.array(F.slice(chunk, 2, _WORDS_PER_RUN)))

        chunk_starts = F.sequence(F.lit(1), F.size(hashes), F.lit(_WORDS_PER_RUN))
        initial_value = F.array(F.array(long_array([0] * self._width)))
        return F.flatten(F.aggregate(chunk_starts, initial_value, add_chunk))

    def fingerprint(
        self, start_sum: Column, end_sum: Column, window_size: Column
    ) -> Column:
        """Compute the SimHash of the ``window_size`` words between two prefix sums."""
        # The bias sets a counter's second-highest bit exactly when its count exceeds half the window.
        flag_bit = self._width - 2
        bias = ((1 << flag_bit) - 1 - F.shiftright(window_size, 1)) * self._ones
        majority_bits = (
            F.shiftleft(
                F.shiftright(end_sum[k] - start_sum[k] + bias, flag_bit).bitwiseAND(
                    self._ones
                ),
                k,
            )
            for k in range(self._width)
        )
        # A nullable join key would repeat this expression in a filter too large for codegen.
        return F.coalesce(reduce(Column.bitwiseOR, majority_bits), F.lit(0))


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def block_keys(fingerprint: Column, window_size: Column) -> Column:
    """Return a join key per fingerprint block, encoding ``window_size``, block index and bits."""
    join_keys = (
        F.shiftleft(window_size.cast("long") * BLOCKS + block, BLOCK_BITS)
        + F.shiftright(fingerprint, block * BLOCK_BITS).bitwiseAND(
            (1 << BLOCK_BITS) - 1
        )
        for block in range(BLOCKS)
    )
    return F.array(*join_keys)


def block_probe_masks(radius: int) -> Column:
    """Return XOR masks that expand indexed block keys to match all fingerprints within ``radius``.

    At least one block differs in at most ``radius // BLOCKS`` bits (Norouzi et al., 2012).
    """
    return long_array(
        [
            sum(1 << bit for bit in bits)
            for n_bits in range(radius // BLOCKS + 1)
            for bits in combinations(range(BLOCK_BITS), n_bits)
        ]
    )
