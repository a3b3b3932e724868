from collections import defaultdict
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehouse.llm.bpe import BytePairCodec, load_ranks
from ratehouse.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    sequence_format,
    write_sequences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text

RANKS = load_ranks()


@settings(deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_segment_tree_bin_packing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


@pytest.mark.parametrize("pool_tokens", [500, 1 << 20])
def test_documents_round_trip_through_packed_sequences(spark, tmp_path, pool_tokens):
    random = Random(1)
    layout = sequence_format(RANKS, 128)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *(random_text(random, random.randint(1, 90)) for _ in range(99)),
    ]
    docs = make_documents_df(spark, enumerate(texts), ["input_ids", "shard"])
    write_sequences(
        pack_documents(docs, RANKS, 128, pool_tokens), str(tmp_path / "packed")
    )

    table = pq.read_table(tmp_path / "packed")
    ids, positions = (
        layout.matrix(table[name]).tolist() for name in ("input_ids", "position_ids")
    )
    chunks_by_doc = defaultdict(dict)
    for row, row_ids, row_positions in zip(table.to_pylist(), ids, positions):
        assert set(row_ids[row["n_tokens"] :]) <= {layout.end_id}
        segments = zip(
            pairwise(row["cu_seqlens"]), row["doc_ids"], row["doc_offsets"], strict=True
        )
        for (start, end), doc_id, offset in segments:
            assert row_positions[start:end] == list(range(end - start))
            chunks_by_doc[doc_id][offset] = row_ids[start:end]
    codec = BytePairCodec(RANKS)
    for doc_id, text in enumerate(texts):
        tokens = [*codec.encode(text or "").tolist(), layout.end_id]
        assert chunks_by_doc[doc_id] == {
            i: tokens[i : i + 128] for i in range(0, len(tokens), 128)
        }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "b")]).coalesce(1)
    assert [row.doc_ids for row in pack_documents(docs, RANKS).collect()] == [
        [1, 1, None]
    ]
    assert pack_documents(docs.limit(0), RANKS).count() == 0


def test_packs_very_long_whitespace_run(spark):
    text = " " * 1_100_000 + "a"
    sizes = (
        pack_documents(make_documents_df(spark, [(1, text)]), RANKS)
        .select("n_tokens")
        .collect()
    )
    assert sum(size for (size,) in sizes) == len(BytePairCodec(RANKS).encode(text)) + 1
