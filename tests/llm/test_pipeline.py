from random import Random

import pytest

import corpus_pipeline
from ratehouse.llm.bpe import decode_tokens, load_ranks
from ratehouse.sources.snapshot import write_table
from tests.llm.corpus import collect_by_id, random_text, random_words

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score string, n_lines string"
)


def write_corpus(spark, folder, texts, labels, benchmark_items):
    docs = [
        (i, text, None, text and len(text) or None, "extra", "extra")
        for i, text in texts.items()
    ]
    write_table(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(2), folder, "documents"
    )
    write_table(
        spark.createDataFrame(labels, "doc_id long, toxic int"), folder, "labels"
    )
    write_table(
        spark.createDataFrame(benchmark_items, "item_id long, text string"),
        folder,
        "benchmark",
    )


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    random = Random(1)
    vocabulary = random_words(random, 200)

    def make_clean_text():
        return " ".join(random.choices(vocabulary, k=60))

    # The insults are synthetic test data.
    toxic = {
        i: f"idiot {make_clean_text()} moron {make_clean_text()}"
        for i in range(100, 140)
    }
    non_toxic = {i: f"{make_clean_text()} {make_clean_text()}" for i in range(100)} | {
        98: None,
        99: "",
    }
    footer = random_text(random, 12)
    benchmark_text = "\n".join(random_text(random, 12) for _ in range(3))
    bodies = {i: make_clean_text() for i in range(200, 206)}
    overlapping = {300: non_toxic[0], 301: f"{non_toxic[1]} more"}
    overlapping |= {
        i: f"{make_clean_text()} {benchmark_text} {make_clean_text()}"
        for i in range(302, 308)
    }
    texts = (
        non_toxic
        | toxic
        | overlapping
        | {i: f"{text}\n{footer}" for i, text in bodies.items()}
    )
    labels = [(i, int(i in toxic)) for i in range(10, 130)]
    write_corpus(spark, str(tmp_path), texts, labels, [(1, benchmark_text)])

    actual = collect_by_id(
        decode_tokens(corpus_pipeline.run(spark, str(tmp_path)), load_ranks())
    )
    expected = non_toxic | bodies | {205: texts[205], 98: ""}
    assert {i: row.decoded.decode() for i, row in actual.items()} == expected
    assert actual[200].n_chars == len(bodies[200])
    assert {(row.score, row.n_lines) for row in actual.values()} == {("extra", "extra")}


@pytest.mark.parametrize("texts", [{}, {None: None}])
def test_empty_or_null_corpus_preserves_row_count(spark, tmp_path, texts):
    write_corpus(spark, str(tmp_path), texts, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(texts)
