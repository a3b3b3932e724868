from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratehouse.llm.language import (
    identify_language,
    make_codewords,
    train_language_model,
)
from ratehouse.llm.queries import document_languages
from ratehouse.sources.snapshot import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tests.snapshots import snapshot

ALPHABETS = {
    "aa": "abcdefg",
    "bb": "efghijk",
    "cc": "jklmnop",
    "dd": "αβγδεζη",
    "ee": "opqrstu",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (random_text(rng, 30, alphabet), lang)
        for lang, alphabet in list(ALPHABETS.items()) * 20
    ]
    rows += [(None, "aa"), ("unlabelled", None), ("123", "zz"), rows[0], rows[0]]
    return train_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_predicts_language_of_held_out_documents(spark):
    snapshot_dir = snapshot("sf0.01")
    predictions_df = document_languages(spark, snapshot_dir).join(
        read_table(spark, snapshot_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    count, accuracy = (
        predictions_df.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert 200 < count < 300
    assert accuracy > 0.98


@pytest.mark.parametrize("languages, distance", [(2, 1), (4, 4), (5, 8), (40, 6)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = make_codewords(languages, 31)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= distance


def test_decoding_corrects_bit_errors(model):
    assert model.languages == list(ALPHABETS)
    for language_index, codeword in enumerate(model.codewords):
        for flipped_bits in combinations(range(len(codeword)), 2):
            margins = 3 * codeword
            margins[list(flipped_bits)] *= -1
            assert np.argmax(model.decode(margins)) == language_index


def test_unknown_script_is_ambiguous(spark, model):
    rows = [
        (0, random_text(Random(2), 40, ALPHABETS["dd"])),
        (1, "漢" * 2 + "".join(map(chr, range(0x4E00, 0x4E04)))),
    ]
    predictions = collect_by_id(
        identify_language(make_documents_df(spark, rows), model)
    )
    assert (predictions[0].lang_pred, predictions[0].ambiguous) == ("dd", False)
    assert predictions[1].ambiguous


def test_handles_edge_case_texts_and_column_collisions(spark, model):
    docs_df = make_documents_df(
        spark, enumerate(EDGE_CASE_TEXTS), ["score", "_computed"]
    )
    predictions = collect_by_id(identify_language(docs_df, model))
    assert [predictions[i].lang_pred == "und" for i in range(7)] == [True] * 5 + [
        False
    ] * 2
    assert all(
        0 <= row.score <= 1 and row["_computed"] == "extra"
        for row in predictions.values()
    )
    assert identify_language(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("words", "en")], ("en", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = train_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    prediction = identify_language(
        make_documents_df(spark, [(None, "any text")]), model
    ).first()
    assert (prediction.lang_pred, prediction.score) == expected
