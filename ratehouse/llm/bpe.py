"""Byte-level BPE as a tree reduction over a monoid of segmentations.

Encoding has two segmentation steps: the split pattern pre-tokenizes text into pieces, and rank-based
merging turns each piece's bytes into tokens. Both steps use the same algorithm. Each half of the
sequence is segmented recursively, and adjacent results are joined by re-segmenting a window around
their boundary. The window doubles until its outermost segments are unchanged, which guarantees
that nothing outside it can change:

- Tokens: a token sequence is the encoding of its bytes if and only if each adjacent pair is the
  encoding of that pair's bytes, since the first merge across a boundary would also occur in the
  pair alone. If the window's first and last tokens are unchanged, every pair in the joined sequence
  comes from the left side, the window or the right side, all of which are valid encodings.
- Pieces: the pattern has no lookbehind and reads at most two characters past a match. A boundary
  followed by two unchanged pieces is therefore final, and splitting continues from it as before.
"""

import base64
import os
from array import array
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame

from ratehouse.llm.batches import add_columns
from ratehouse.llm.columns import sanitize_text

# Pre-tokenization pattern and file name of the default public byte-level vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_PACKED_ID = "<u4"
# These caches use about 20 MB and 10 MB per task, respectively.
_PIECE_CACHE_SIZE = 150_000
_WINDOW_CACHE_SIZE = 30_000
_MAX_CACHE_KEY_LENGTH = 32


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file, by default the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column, without special tokens. Null or empty text produces no ids.

    Ids are stored as an array or, if ``packed``, as binary little-endian unsigned 32-bit integers.
    """
    codec = BytePairCodec(ranks)

    def encode(text: str) -> tuple:
        ids = codec.encode(text)
        return (ids.astype(_PACKED_ID).tobytes() if packed else ids,)

    schema = "token_ids binary" if packed else "token_ids array<int>"
    return add_columns(docs, [sanitize_text(text_col)], encode, schema)


def decode_tokens(
    docs: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed or unpacked token ids into a binary ``decoded`` column.

    The result is null if the input is null or contains a null or unknown id. It is binary because
    a slice of ids may end in the middle of a character.
    """
    codec = BytePairCodec(ranks)

    def decode(ids: np.ndarray | bytes | None) -> tuple[bytes | None]:
        if isinstance(ids, bytes):
            ids = np.frombuffer(ids, _PACKED_ID)
        try:
            return (None if ids is None else codec.decode(ids),)
        except KeyError:
            return (None,)

    return add_columns(docs, [ids_col], decode, "decoded binary")


class BytePairCodec:
    """BPE encoder and decoder for individual texts. Leaf sizes do not affect the output."""

    def __init__(
        self, ranks: Mapping[bytes, int], leaf_chars: int = 2048, leaf_bytes: int = 12
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._leaf_chars = leaf_chars
        self._leaf_bytes = leaf_bytes
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._piece_ids = _BoundedCache(self._encode_piece, _PIECE_CACHE_SIZE)
        window_cache = _BoundedCache(self._merge_by_rank, _WINDOW_CACHE_SIZE)
        self._join_tokens = partial(join_cuts, window_cache.__getitem__, 1)

    def encode(self, text: str) -> np.ndarray:
        def encode_leaf(leaf: list[str]) -> bytes:
            return b"".join(map(self._piece_ids.__getitem__, leaf))

        split = partial(self._pattern.findall, concurrent=False)
        pieces = tree_reduce(
            text, self._leaf_chars, split, partial(join_cuts, split, 2)
        )
        return np.frombuffer(
            tree_reduce(pieces, self._leaf_chars, encode_leaf, add), np.int32
        )

    def decode(self, ids: np.ndarray) -> bytes:
        def decode_leaf(leaf: np.ndarray) -> bytes:
            return b"".join(map(self._tokens.__getitem__, leaf.tolist()))

        return tree_reduce(ids, self._leaf_chars, decode_leaf, add)

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a piece as packed ids. As in tiktoken, an in-vocabulary piece skips merging."""
        data = piece.encode()
        if data in self._ranks:
            tokens = [data]
        else:
            tokens = tree_reduce(
                data, self._leaf_bytes, self._merge_by_rank, self._join_tokens
            )
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _merge_by_rank(self, data: bytes) -> list[bytes]:
        """Starting from single bytes, repeatedly merge the lowest-rank pair, leftmost first."""
        size, get_rank = len(data), self._ranks.get
        # end_of maps a token's start offset to its end (0 if no token starts there).
        # start_of is the reverse mapping.
        end_of = list(range(1, size + 1))
        start_of = list(range(-1, size))
        pair_heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(pair_heap)
        while pair_heap:
            _, start, middle, end = heappop(pair_heap)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, 0, start
                if (
                    start
                    and (rank := get_rank(data[start_of[start] : end])) is not None
                ):
                    heappush(pair_heap, (rank, start_of[start], start, end))
                if (
                    end < size
                    and (rank := get_rank(data[start : end_of[end]])) is not None
                ):
                    heappush(pair_heap, (rank, start, end, end_of[end]))
        return [data[start:end] for start, end in enumerate(end_of) if end]


def tree_reduce(
    sequence: Sequence, leaf_size: int, map_leaf: Callable, combine: Callable
):
    """Recursively halve ``sequence``, apply ``map_leaf`` to each leaf and combine the results."""
    if len(sequence) <= leaf_size:
        return map_leaf(sequence)
    middle = len(sequence) // 2
    return combine(
        tree_reduce(sequence[:middle], leaf_size, map_leaf, combine),
        tree_reduce(sequence[middle:], leaf_size, map_leaf, combine),
    )


def join_cuts(cut: Callable, margin: int, left: list, right: list) -> list:
    """Compute the segmentation ``cut(a + b)`` from ``left = cut(a)`` and ``right = cut(b)``.

    A side is stable once the window covers it entirely or the window's outermost ``margin``
    segments on that side are unchanged.
    """
    if not left or not right:
        return left + right
    empty, width = left[0][:0], 2 * margin
    while True:
        tail, head = left[-width:], right[:width]
        window = cut(empty.join(tail + head))
        left_stable = width >= len(left) or window[:margin] == tail[:margin]
        right_stable = width >= len(right) or window[-margin:] == head[-margin:]
        if left_stable and right_stable:
            return left[:-width] + window + right[width:]
        width *= 2


class _BoundedCache(dict):
    """Size-limited cache that memoizes a function's results for short keys.

    When full, it evicts the newest quarter of its entries, since frequent keys tend to occur early.
    """

    def __init__(self, func: Callable, capacity: int):
        self._function, self._capacity = func, capacity

    def __missing__(self, key: str | bytes):
        result = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4):
                    self.popitem()
            self[key] = result
        return result
