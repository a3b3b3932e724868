"""Packing documents into training sequences using best-fit decreasing (Ding et al., 2024).

Documents are split only if they exceed the sequence length, and no tokens are dropped. Each task
packs its own partition in pools, so there is no shuffle; repartition first to mix the documents.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ratehouse.llm.batches import map_rows
from ratehouse.llm.bpe import SPLIT_PATTERN, BytePairCodec
from ratehouse.llm.columns import sanitize_text

_SEQUENCE_SCHEMA = """shard int, sequence_no long, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""


class Segment(NamedTuple):
    """A contiguous slice of a document's tokens, starting at ``offset``, packed as one unit."""

    doc_id: int | None
    offset: int
    tokens: np.ndarray


@dataclass(frozen=True)
class SequenceFormat:
    """Layout of sequences of ``length`` token ids. ``end_id``, the highest id, is EOS and padding."""

    length: int
    end_id: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if max(self.end_id, self.length - 1) < 1 << 16 else "<u4")

    def matrix(self, column: pa.ChunkedArray) -> np.ndarray:
        """Decode stored ``input_ids`` or ``position_ids`` into a matrix with a row per sequence."""
        return np.frombuffer(b"".join(column.to_pylist()), self.dtype).reshape(
            -1, self.length
        )


def sequence_format(ranks: Mapping[bytes, int], length: int = 2048) -> SequenceFormat:
    if length < 1:
        raise ValueError(f"a sequence must hold at least one token, not {length}")
    return SequenceFormat(length, max(ranks.values()) + 1)


def pack_documents(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    length: int = 2048,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenise and pack all texts, returning one row per sequence, numbered within its ``shard``.

    ``input_ids`` and ``position_ids`` are matrix rows encoded according to ``sequence_format``.
    Positions restart at 0 for each segment and are 0 in the padding. Segment i spans
    ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and starts at token ``doc_offsets[i]`` of document
    ``doc_ids[i]``.

    Every row of ``docs`` is packed, including duplicates and rows with a null id. A null or empty
    text produces only the EOS token. Segments of equal length are placed in input order.
    """
    layout = sequence_format(ranks, length)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = _build_encoder(ranks)
        segments = (
            segment
            for doc_id, text in rows
            for segment in _split_into_segments(doc_id, encode(text), layout)
        )
        sequences = (
            [pool[index] for index in indices]
            for pool in _pool_segments(segments, pool_tokens)
            for indices in best_fit_decreasing(
                [len(segment.tokens) for segment in pool], length
            )
        )
        for sequence_no, sequence in enumerate(sequences):
            yield TaskContext.get().partitionId(), sequence_no, *_build_sequence(
                sequence, layout
            )

    return map_rows(
        docs.select("doc_id", sanitize_text("text")), pack_partition, _SEQUENCE_SCHEMA
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet to a new directory at ``path`` and read them back."""
    sequences.write.parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(_SEQUENCE_SCHEMA).parquet(path)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of indices into ``sizes``, placed largest first in the fullest bin that fits."""
    bins, open_bins = [], BinCapacityTree(capacity)
    for index in sorted(range(len(sizes)), key=lambda index: -sizes[index]):
        free_space, bin_index = open_bins.take_tightest(sizes[index]) or (
            capacity,
            len(bins),
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(index)
        open_bins.put(free_space - sizes[index], bin_index)
    return bins


class BinCapacityTree:
    """A max segment tree that indexes open bins by their free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, free_space: int, bin_index: int) -> None:
        if free_space:
            self._bins[free_space].append(bin_index)
            self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (free space, bin index); return None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        bin_index = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bin_index

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _build_encoder(ranks: Mapping[bytes, int]) -> Callable[[str], np.ndarray]:
    """Build an encoder that uses tiktoken and falls back to ``BytePairCodec``.

    tiktoken is faster, but its regex engine fails on inputs such as a million spaces.
    """
    primary = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    fallback = BytePairCodec(ranks)

    def encode(text: str) -> np.ndarray:
        try:
            return primary.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            return fallback.encode(text)

    return encode


def _split_into_segments(
    doc_id: int | None, token_ids: np.ndarray, layout: SequenceFormat
) -> Iterator[Segment]:
    tokens = np.append(token_ids, layout.end_id).astype(layout.dtype)
    for offset in range(0, len(tokens), layout.length):
        yield Segment(doc_id, offset, tokens[offset : offset + layout.length])


def _pool_segments(
    segments: Iterable[Segment], pool_tokens: int
) -> Iterator[list[Segment]]:
    """Batch consecutive segments into pools of about ``pool_tokens`` tokens.

    Each segment counts as at least 64 tokens to account for its memory overhead.
    """
    pool, size = [], 0
    for segment in segments:
        pool.append(segment)
        size += max(len(segment.tokens), 64)
        if size >= pool_tokens:
            yield pool
            pool, size = [], 0
    yield pool


def _build_sequence(segments: Sequence[Segment], layout: SequenceFormat) -> tuple:
    input_ids = np.full(layout.length, layout.end_id, layout.dtype)
    position_ids = np.zeros(layout.length, layout.dtype)
    cu_seqlens = [0]
    for segment in segments:
        span = slice(cu_seqlens[-1], cu_seqlens[-1] + len(segment.tokens))
        input_ids[span], position_ids[span] = segment.tokens, np.arange(
            len(segment.tokens)
        )
        cu_seqlens.append(span.stop)
    doc_ids, offsets, _ = zip(*segments)
    return (
        cu_seqlens[-1],
        input_ids.tobytes(),
        position_ids.tobytes(),
        cu_seqlens,
        doc_ids,
        offsets,
    )
