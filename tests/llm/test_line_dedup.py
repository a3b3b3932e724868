import string
from collections import defaultdict
from random import Random

import pytest

from ratehouse.llm.line_dedup import dedup_lines, drop_common_lines, hash_lines
from ratehouse.llm.line_index import LineIndex
from ratehouse.llm.queries import deduplicated_lines
from ratehouse.llm.sql import DEDUPLICATED_LINES_SQL
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.snapshots import assert_matches_sql, snapshot


def corpus():
    rng = Random(1)
    shared_lines = [random_text(rng, 10) for _ in range(25)] + [
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        "Aé" * 20,
    ]
    formatters = [str, str.upper, " \t{}\r".format, "\xa0{}".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line) for line in rng.choices(shared_lines, k=4)
        )
        for _ in range(70)
    ]
    return [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                "\n".join([shared_lines[0]] * 20_000),
                shared_lines[0],
            ],
            -20,
        )
    ]


def reference_line_dedup(rows):
    def normalize(line):
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        k: max(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_reference(result_df, rows):
    actual = map(
        tuple, result_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    )
    assert sorted(actual, key=str) == sorted(reference_line_dedup(rows), key=str)


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_query_matches_reference_sql(spark):
    snapshot_dir = snapshot("sf0.01")
    assert_matches_sql(
        deduplicated_lines(spark, snapshot_dir), DEDUPLICATED_LINES_SQL, snapshot_dir
    )


def test_edge_case_rows_match_reference(spark):
    rows = corpus()
    rows += [rows[30]] * 5 + [(None, rows[31][1]), (rows[32][0], rows[33][1])]
    docs_df = make_documents_df(spark, rows, ["n_lines", "line", "keeper", "_dropped"])
    result_df = dedup_lines(docs_df, batches=2)
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    assert_matches_reference(result_df, rows)


def test_index_resumes_compacts_and_is_idempotent(spark, tmp_path):
    rows = corpus()
    docs_df = make_documents_df(spark, rows)
    lines_df = hash_lines(docs_df).cache()
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        index = LineIndex(spark, str(tmp_path), fanout=2)
        index.add(batch_id, lines_df.filter(f"pmod(doc_id, 5) = {batch_id}"))
    assert [(run.first, run.last) for run in index.runs()] == [(0, 3), (4, 4)]
    assert_matches_reference(drop_common_lines(docs_df, lines_df, index), rows)
    with pytest.raises(ValueError, match="batch 5"):
        index.add(7, lines_df)


def test_batch_skips_lines_already_resolved_as_common(spark, tmp_path):
    lines_df = hash_lines(
        make_documents_df(spark, [(doc_id, "x" * 40) for doc_id in range(10)])
    )
    index = LineIndex(spark, str(tmp_path))
    index.add(0, lines_df.filter("doc_id >= 5"))
    index.add(1, lines_df.filter("doc_id < 5"))
    assert (
        spark.read.schema("keeper long")
        .parquet(f"{tmp_path}/{index.runs()[1].name}")
        .isEmpty()
    )
    assert [row.keeper for row in index.common_lines().collect()] == [9]


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0
