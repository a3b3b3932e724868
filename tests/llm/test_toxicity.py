"""Toxicity classifier tests. The insults and obfuscated words are synthetic test data."""

from random import Random

import pytest

from ratehouse.llm.queries import toxicity_scores
from ratehouse.llm.toxicity import (
    drop_toxic,
    join_labels,
    score_toxicity,
    train_toxicity_model,
)
from ratehouse.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    normalise_text,
)
from ratehouse.sources.snapshot import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
)
from tests.snapshots import snapshot

VOCABULARY = random_words(Random(0), 300)


def make_clean_text(random):
    return " ".join(random.choices(VOCABULARY, k=random.randint(20, 60)))


def make_toxic_text(random, insults=("zorblat", "zorblats", "quuxwit")):
    return " ".join(
        part
        for _ in range(2)
        for part in (random.choice(insults), make_clean_text(random))
    )


@pytest.fixture(scope="module")
def model(spark):
    random = Random(1)
    rows = [
        (f"{make_clean_text(random)} {make_clean_text(random)}", 0) for _ in range(300)
    ]
    rows += [(make_toxic_text(random), 1) for _ in range(60)]
    duplicated_text = f"{make_toxic_text(random)} bystander {make_clean_text(random)}"
    rows += [(f"{duplicated_text} {i}", 1) for i in range(30)]
    rows += [(None, 0), ("", 0), (make_toxic_text(random), None), rows[0]]
    return train_toxicity_model(
        spark.createDataFrame(rows, "text string, toxic int"), trees=5
    )


def test_holdout_recall_precision_and_brier_score(spark):
    folder = snapshot("sf0.1")
    scores = toxicity_scores(spark, folder).filter("held_out")
    rows = scores.join(read_table(spark, folder, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic * row.predicted for row in rows)
    assert true_positives > 0.9 * sum(row.toxic for row in rows) > 50
    assert true_positives > 0.9 * sum(row.predicted for row in rows)
    assert sum((row.score - row.toxic) ** 2 for row in rows) / len(rows) < 0.02


def test_drops_unseen_and_obfuscated_toxic_texts_and_keeps_clean_texts(spark, model):
    random = Random(2)
    texts = [
        make_toxic_text(random),
        make_toxic_text(random, ["Z0rbl@t!"]),
        *(make_clean_text(random) for _ in range(20)),
    ]
    docs = make_documents_df(
        spark, enumerate(texts), ["score", "features", "_margin", "_toxicity"]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.collect()) == sorted(docs.filter("doc_id >= 2").collect())


def test_lexicon_excludes_neutral_words_from_duplicated_toxic_text(model):
    assert "zorblat" in model.lexicon.weights
    assert "bystander" not in model.lexicon.weights


def test_scores_edge_case_texts(spark, model):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS), ["score"])
    actual = collect_by_id(score_toxicity(docs, model))
    assert all(0 <= actual[i].score < 0.5 for i in range(len(EDGE_CASE_TEXTS)))
    assert actual[0].score == actual[1].score
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0), (2, None)], 0), ([(1, 0), (1, 1)], 1)]
)
def test_single_class_training_data_gives_constant_score(spark, labels, score):
    docs = make_documents_df(spark, [(1, "some text"), (2, "more text")])
    labelled = join_labels(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert {
        row.score
        for row in score_toxicity(docs, train_toxicity_model(labelled)).collect()
    } == {score}


def test_features_detect_second_person_uppercase_and_obfuscation():
    def get_style_features(text):
        return extract_dense_features(text, Lexicon({}))[-6:]

    assert normalise_text("1D10T…«x»").split() == ["idiot", "x"]
    assert get_style_features("a calm text") == [0] * 6
    assert all(get_style_features("YOU id10t! m.o.r.o.n"))
    assert (
        get_style_features("you idiot")[0]
        > get_style_features("you " + "and so on " * 20 + "idiot")[0]
        > 0
    )


def test_join_labels_downsamples_to_about_max_labels(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS toxic"
    )
    assert 400 < join_labels(docs, docs, max_labels=500).count() < 600
