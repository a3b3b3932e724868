import math
from collections import Counter
from random import Random

import numpy as np
import pytest
import regex
import xxhash

from ratehouse.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from ratehouse.llm.queries import benchmark_leaks
from ratehouse.sources.snapshot import read_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.snapshots import snapshot


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def compute_hash_bits(words):
    hashes = np.array(
        [word and xxhash.xxh64_intdigest(word.encode(), 42) or 0 for word in words],
        "u8",
    )
    return np.unpackbits(hashes.view("u1")).reshape(-1, 64)


def brute_force(docs, items, settings):
    """Compare every document window with every benchmark item, without a prefilter or index."""
    item_shingles = {
        i: set(zip(w, w[1:], w[2:])) for i, text in items if (w := tokenize_words(text))
    }
    shingle_counts = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )
    weights = {
        shingle: 1 / (1 + math.log(count)) for shingle, count in shingle_counts.items()
    }
    for item_id, item in items:
        size = len(tokenize_words(item))
        item_simhash = 2 * compute_hash_bits(tokenize_words(item)).sum(axis=0) > size
        for doc_id, text in docs:
            words = tokenize_words(text) + [""] * size
            candidates = []
            bits = compute_hash_bits(words)
            for start in range(len(words) - size):
                num_words = min(size, len(words) - size - start)
                distance = (
                    (2 * bits[start : start + size].sum(axis=0) > num_words)
                    != item_simhash
                ).sum()
                if distance <= settings.radius:
                    window = words[start : start + size]
                    window_shingles = list(zip(window, window[1:], window[2:]))
                    shared_weight = sum(
                        weights[shingle]
                        for shingle in item_shingles[item_id] & set(window_shingles)
                    )
                    unmatched_count = sum(
                        shingle not in item_shingles[item_id]
                        for shingle in window_shingles
                    )
                    similarity = shared_weight / (
                        sum(map(weights.get, item_shingles[item_id])) + unmatched_count
                    )
                    candidates.append((-round(similarity, 9), distance, start))
            if candidates and -min(candidates)[0] >= settings.min_similarity:
                yield doc_id, item_id, -min(candidates)[0], *min(candidates)[1:]


@pytest.mark.parametrize(
    "settings", [LeakSettings(), LeakSettings(radius=6, min_similarity=0.3)]
)
def test_find_leaks_matches_brute_force(spark, settings):
    rng = Random(1)
    template = random_text(rng, 6)
    items = list(
        enumerate(
            f"{template} {random_text(rng, size)}" for size in (6, 14, 14, 30, 55)
        )
    )
    passages = [
        replace_random_words(rng, text, num_edits)
        for _, text in items
        for num_edits in (0, 1, 2, 3, 6)
    ]
    passages += [
        template,
        items[3][1].upper().replace(" ", ",\n"),
        f"{items[0][1]} {items[1][1]}",
    ]
    texts = [
        f"{random_text(rng, rng.randint(0, 130))} {p} {random_text(rng, 9)}"
        for p in passages
    ]
    docs = list(enumerate([*texts, items[4][1], items[4][1][:-20], *EDGE_CASE_TEXTS]))
    leaks = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), settings
    ).collect()
    expected = sorted(brute_force(docs, items, settings))
    assert (
        sorted((*row[:2], round(row.similarity, 9), *row[3:]) for row in leaks)
        == expected
    )
    assert len(expected) > 12


def make_truncated_items():
    """Return synthetic (docs, items), where each doc is an item missing its first or last 10%."""
    rng = Random(5)
    items = list(enumerate(random_text(rng, size) for size in (20, 30, 40, 50, 60)))
    truncations = [
        (tokenize_words(text), len(tokenize_words(text)) // 10) for _, text in items
    ]
    docs = list(
        enumerate(" ".join(part) for w, n in truncations for part in (w[:-n], w[n:]))
    )
    return docs, items


def test_simhash_ignores_padding_past_document_end(spark):
    (docs, items), settings = make_truncated_items(), LeakSettings(radius=11)
    leaks = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), settings
    ).collect()
    assert sorted(map(tuple, leaks)) == sorted(brute_force(docs, items, settings)) != []


def test_documents_shorter_than_item_match_similarity_only_search(spark):
    docs, items = make_truncated_items()
    leaks = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    ).collect()
    assert sorted(map(tuple, leaks)) == sorted(
        brute_force(docs, items, LeakSettings(radius=64))
    )
    assert len(leaks) == len(docs)


@pytest.mark.parametrize(
    "settings, radius", [(LeakSettings(), 64), (LeakSettings(radius=13), 13)]
)
def test_finds_truncated_passages_with_large_hamming_distance(spark, settings, radius):
    # Synthetic items, half sharing a template, truncated to near the similarity threshold.
    rng = Random(6)
    prefixes = [random_text(rng, 5), ""] * 20
    items = list(
        enumerate(
            f"{prefix} {random_text(rng, rng.randint(10, 30))}" for prefix in prefixes
        )
    )
    truncations = [
        (w, len(w) // divisor)
        for _, text in items
        if (w := tokenize_words(text))
        for divisor in (4, 5)
    ]
    passages = [" ".join(part) for w, n in truncations for part in (w[:-n], w[n:])]
    texts = [
        f"{random_text(rng, rng.randint(0, 40))} {p} {random_text(rng, 9)}"
        for p in passages
    ]
    docs = list(enumerate([*texts, *passages[::3]]))
    leaks = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), settings
    ).collect()
    expected = sorted(brute_force(docs, items, LeakSettings(radius=radius)))
    assert sorted(map(tuple, leaks)) == expected
    assert max(row.distance for row in leaks) >= min(radius, 16)


def test_repeated_shingles_in_window_are_weighted_once(spark):
    rng = Random(3)
    settings = LeakSettings(min_similarity=0.3)
    items, docs = (
        list(enumerate(" ".join(rng.choices("abcd", k=size)) for size in sizes))
        for sizes in ((9, 30, 70), (2, 25, 64, 65, 200))
    )
    leaks = find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), settings
    ).collect()
    assert sorted(map(tuple, leaks)) == sorted(brute_force(docs, items, settings)) != []


def test_handles_mix_of_very_long_and_short_items(spark):
    rng = Random(4)
    long_item = random_text(rng, 6000)
    short_item = random_text(rng, 15)
    texts = [
        f"{random_text(rng, 700)} {long_item} {random_text(rng, 700)}",
        replace_random_words(rng, long_item, 100),
    ]
    texts += [f"{random_text(rng, 30)} {short_item}" for _ in range(200)]
    benchmark_df = make_benchmark_df(spark, [(1, long_item), (2, short_item)])
    leaks = sorted(
        find_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df).collect()
    )
    assert leaks[0] == (0, 1, 1.0, 0, 700)
    assert leaks[1][:2] == (1, 1)
    assert leaks[2:] == [(doc_id, 2, 1.0, 0, 30) for doc_id in range(2, 202)]


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_leaks_query_matches_verbatim_search(spark):
    snapshot_dir = snapshot("sf0.01")
    docs, items = (
        [(row[0], f" {' '.join(tokenize_words(row.text))} ") for row in df.collect()]
        for df in read_tables(spark, snapshot_dir, "documents", "benchmark")
    )
    verbatim_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    assert (
        {row[:2] for row in benchmark_leaks(spark, snapshot_dir).collect()}
        == verbatim_matches
        != set()
    )


def test_handles_edge_case_rows_long_texts_and_column_collisions(spark):
    rng = Random(2)
    item = random_text(rng, 20)
    long_text = random_text(rng, 50_000)
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "so few")]
    )
    rows = [
        (1, f"{long_text} {item}"),
        (2, item),
        (2, item),
        (None, item),
        (3, long_text),
        (4, "so few"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (5, None)], ["words", "item_id", "start", "size"]
    )
    clean_df = drop_contaminated(
        docs_df, benchmark_df.selectExpr("*", "0 AS doc_id", "0 AS words")
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4, 5]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])]
)
def test_empty_input_has_no_leaks(spark, docs, items):
    assert (
        find_leaks(
            make_documents_df(spark, docs), make_benchmark_df(spark, items)
        ).count()
        == 0
    )
