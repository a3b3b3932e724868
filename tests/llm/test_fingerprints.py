from random import Random

import pytest
from pyspark.sql import functions as F

from ratehouse.llm.fingerprints import (
    estimate_containment,
    merge_sketches,
    downsample_sketch,
    estimate_jaccard,
    with_sketch,
    with_sketches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_text,
)


def make_sketched_pair(spark, text_a, text_b, **sketch_options):
    pair_df = spark.createDataFrame([(text_a, text_b)], "first string, second string")
    return with_sketches(
        pair_df.coalesce(1), {"a": "first", "b": "second"}, **sketch_options
    )


def shingles(text):
    return {text[i : i + 12] for i in range(len(text) - 11)}


@pytest.mark.parametrize("fraction, tolerance", [(1, 1e-12), (1 / 32, 0.06)])
def test_jaccard_estimate_is_within_tolerance(spark, fraction, tolerance):
    text = random_text(Random(1), 3000)
    edited_text = replace_random_words(Random(2), text, 400)
    expected = len(shingles(text) & shingles(edited_text)) / len(
        shingles(text) | shingles(edited_text)
    )
    pair_df = make_sketched_pair(spark, text, edited_text, fraction=fraction)
    (estimate,) = pair_df.select(estimate_jaccard(pair_df.a, pair_df.b)).first()
    assert estimate == pytest.approx(expected, abs=tolerance)


def test_containment_detects_substring_of_much_longer_text(spark):
    long_text = random_text(Random(1), 100_000)
    pair_df = make_sketched_pair(spark, long_text[5000:5650], long_text)
    short_in_long, long_in_short = pair_df.select(
        estimate_containment(pair_df.a, pair_df.b),
        estimate_containment(pair_df.b, pair_df.a),
    ).first()
    assert short_in_long == 1
    assert long_in_short == pytest.approx(0.001, abs=0.0007)


def test_merged_and_downsampled_halves_match_full_text_sketch(spark):
    text = random_text(Random(1), 2000)
    halves_df = make_sketched_pair(spark, text[:6011], text[6000:], fraction=1 / 4)
    (merged_sketch,) = halves_df.select(
        downsample_sketch(merge_sketches(halves_df.a, halves_df.b), 1 / 32)
    ).first()
    assert (
        merged_sketch
        == with_sketch(make_documents_df(spark, [(1, text)])).first().sketch
    )


def test_short_text_sketches_are_distinct_and_support_merge_and_downsample(spark):
    rng = Random(1)
    texts = [random_text(rng, 8) for _ in range(100)]
    rows = [(text, text[:23], text[12:], random_text(rng, 2)) for text in texts]
    columns = ("whole", "head", "tail", "other")
    parts_df = with_sketch(
        spark.createDataFrame(rows, columns).coalesce(1), "whole", "fine", 1 / 4
    )
    whole, head, tail, other = map(F.col, columns)
    result_df = with_sketches(parts_df, dict(zip(columns, columns))).select(
        whole,
        merge_sketches(head, tail).alias("merged"),
        downsample_sketch(F.col("fine"), 1 / 32).alias("rescaled"),
        estimate_jaccard(head, other).alias("unrelated"),
        estimate_containment(head, whole).alias("contained"),
    )
    results = result_df.collect()
    assert all(row.whole == row.merged == row.rescaled != [] for row in results)
    assert {row.unrelated for row in results} == {0}
    assert {row.contained for row in results} == {None, 1}


def test_handles_edge_case_texts_and_column_collisions(spark):
    docs_df = make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2, ["sketch"])
    sketch = F.col("sketch")
    result_df = with_sketch(docs_df, fraction=1).select(
        "doc_id", F.size(sketch), estimate_jaccard(sketch, sketch)
    )
    assert sorted(result_df.collect()) == sorted(
        [(i, int(i > 1), 1.0) for i in range(7)] * 2
    )
    assert with_sketch(docs_df.limit(0)).count() == 0
    pair_df = make_sketched_pair(spark, None, "text")
    assert pair_df.select(estimate_containment(pair_df.a, pair_df.b)).first()[0] is None
