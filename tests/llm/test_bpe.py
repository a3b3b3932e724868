import hashlib
import struct
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehouse.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_tokens,
    encode_texts,
    load_ranks,
)
from ratehouse.llm.queries import token_round_trip
from ratehouse.sources.snapshot import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tests.snapshots import snapshot

RANKS = load_ranks()
TINY_LEAF_CODEC = BytePairCodec(RANKS, leaf_chars=1, leaf_bytes=1)
EDGE_CASE_FRAGMENTS = [*"'stlrevd a1.é漢😀\n\t\x1c\x85\xa0", "  ", "'ll", "the", "ing"]


def make_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODING = make_reference_encoding(RANKS)


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    | st.text(max_size=40)
)
def test_encoding_with_single_character_leaves_matches_tiktoken(text):
    token_ids = TINY_LEAF_CODEC.encode(text)
    assert token_ids.tolist() == REFERENCE_ENCODING.encode_ordinary(text)
    assert TINY_LEAF_CODEC.decode(token_ids) == text.encode()


@pytest.mark.parametrize("seed", range(10))
def test_window_expansion_matches_tiktoken_with_random_ranks(seed):
    rng = Random(seed)
    merges = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *merges])
    }
    codec = BytePairCodec(ranks, leaf_bytes=2)
    reference = make_reference_encoding(ranks)
    for pattern in (
        "a",
        "ab",
        "abc",
        *("".join(rng.choices("abc", k=60)) for _ in range(20)),
    ):
        assert codec.encode(pattern * 7).tolist() == reference.encode_ordinary(
            pattern * 7
        )


def test_round_trips_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "xy" * 4000,
        " " * 5000 + "a",
        random_text(Random(1), 20_000),
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")], ["token_ids"]
    )
    rows = decode_tokens(encode_texts(docs_df, RANKS), RANKS).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.decoded == (row.text or "").encode()
        assert row.token_ids == REFERENCE_ENCODING.encode_ordinary(row.text or "")
    assert encode_texts(docs_df.limit(0), RANKS).count() == 0


def test_null_and_unknown_ids_decode_to_null(spark):
    tokens_df = spark.createDataFrame(
        [(None,), ([1, None],), ([-1],), ([99_999],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in decode_tokens(tokens_df.coalesce(1), RANKS).collect()
    ] == [None] * 4


def test_round_trip_query_digests_match_tiktoken(spark):
    snapshot_dir = snapshot("sf0.001")
    actual = collect_by_id(token_round_trip(spark, snapshot_dir))
    for doc in read_table(spark, snapshot_dir, "documents").collect():
        token_ids = REFERENCE_ENCODING.encode_ordinary(doc.text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed_ids, doc.text.encode())
        )
        assert actual[doc.doc_id] == (doc.doc_id, len(token_ids), *digests)
