from itertools import combinations
from random import Random

import pytest

from ratehouse.llm import group_links
from ratehouse.llm.minhash import MinHasher, MinHashSettings
from ratehouse.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from ratehouse.llm.queries import near_copy_groups
from ratehouse.llm.sql import NEAR_COPY_GROUPS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.snapshots import assert_matches_sql, snapshot


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    )


def corpus():
    """Build rows with a large loose cluster, a transitive chain, a shared passage and boundary pairs."""
    random = Random(1)
    base = random_text(random, 150)
    passage = random_text(random, 60)
    chain = [random_text(random, 100)]
    for _ in range(30):
        chain.append(replace_random_words(random, chain[-1], 2))
    texts = [
        replace_random_words(random, base, random.randint(0, 6)) for _ in range(120)
    ] + chain
    texts += [
        f"{passage} {random_text(random, random.randint(4, 30))}" for _ in range(50)
    ]
    for prefix_length in (84, 83):
        full_text = random_text(random, 104)
        texts += [full_text, " ".join(full_text.split()[:prefix_length])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords\n",
        "É",
        "é",
        "two\xa0words",
    ]
    random.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_query_matches_sql(spark):
    folder = snapshot("sf0.01")
    assert_matches_sql(near_copy_groups(spark, folder), NEAR_COPY_GROUPS_SQL, folder)


@pytest.mark.parametrize("block_size", [6, 512])
def test_groups_match_brute_force_for_any_block_size(spark, block_size):
    rows = corpus()
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), block_size=block_size
    )
    assert sorted(groups_df.collect()) == brute_force(rows)


@pytest.mark.parametrize("own_words", [40, 15])
def test_shared_passage_does_not_trigger_cross_block_comparison(
    spark, monkeypatch, own_words
):
    def fail_if_called(*_):
        pytest.fail("the blocks of a bucket were compared with each other")

    monkeypatch.setattr(group_links, "_link_stragglers", fail_if_called)
    random = Random(2)
    passage = random_text(random, 100 - own_words)
    texts = [f"{passage} {random_text(random, own_words)}" for _ in range(600)]
    rows = list(enumerate([*texts, *(f"{text} more" for text in texts[:3])]))
    groups_df = group_near_duplicates(make_documents_df(spark, rows), block_size=16)
    assert sorted(groups_df.collect()) == brute_force(rows)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    random = Random(bits)
    hasher = MinHasher(MinHashSettings(permutations=2048, bits=bits))
    base = random_text(random, 500)
    texts = [
        replace_random_words(random, base, num_changes)
        for num_changes in (0, 10, 40, 500)
    ]
    signatures = hasher.unpack(
        [hasher.pack(hasher.minima(hasher.shingles(t.encode()))) for t in texts]
    )
    expected = [
        len(shingles(base) & shingles(t)) / len(shingles(base) | shingles(t))
        for t in texts
    ]
    assert hasher.estimate(signatures[0], signatures).tolist() == pytest.approx(
        expected, abs=0.07
    )


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (2, "same"),
        (None, "same"),
        (3, None),
    ]
    docs = make_documents_df(
        spark, rows, ["kept", "node", "payload", "group", "_lookup_doc_id"]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "1",
        "3",
        "None",
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
