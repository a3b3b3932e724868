import gzip
import hashlib
from random import Random

import pytest
from pyspark.errors import PythonException

from ratehouse.llm.queries import archived_pages
from ratehouse.llm.sql import ARCHIVED_PAGES_SQL
from ratehouse.llm.warc import read_archive, read_manifest, write_archive
from tests.llm.corpus import random_text
from tests.snapshots import assert_matches_sql, snapshot

PAGES_SCHEMA = "page_id long, url string, html string"


def make_pages_df(spark, count):
    random = Random(1)
    rows = [
        (n * 7 % count, f"https://example.com/{n}", random_text(random, 100))
        for n in range(count)
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def read_warc_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_query_matches_sql(spark):
    folder = snapshot("sf0.01")
    assert_matches_sql(archived_pages(spark, folder), ARCHIVED_PAGES_SQL, folder)


def test_edge_case_pages_and_revisit_records_round_trip(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    # Synthetic payload and URL that mimic WARC record syntax.
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    injected_url = "a b\r\nWARC-Type: x"
    rows = [
        (1, "a", large_html),
        (9, None, large_html),
        (9, None, large_html),
        (None, "", large_html),
        (2, "b", small_html),
    ]
    rows += [
        (3, "c", small_html),
        (4, "d", None),
        (5, injected_url, injected_html),
        (-6, "e", "y" * 3_000_000),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS shard"
    )
    archive_path = str(tmp_path / "an archive")
    write_archive(pages, archive_path)

    records = read_archive(spark, archive_path).collect()
    assert sorted(str(record.page_id) for record in records) == sorted(
        str(row[0]) for row in rows
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    for record in records:
        payload = payloads[record.page_id]
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        expected = (
            ("revisit", None, 9)
            if record.page_id in (1, None)
            else ("response", payload, None)
        )
        assert (record.record_type, record.payload, record.refers_to) == expected


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    pages = make_pages_df(spark, 200)
    for name, num_partitions in (("one", 1), ("other", 5)):
        write_archive(
            pages.repartition(num_partitions),
            str(tmp_path / name),
            file_bytes=20_000,
            shards=3,
        )
    warc_files = read_warc_files(tmp_path / "one")
    assert warc_files == read_warc_files(tmp_path / "other")
    assert len(warc_files) > 6 and max(map(len, warc_files.values())) <= 20_000
    lines = gzip.decompress(b"".join(warc_files.values())).split(b"\r\n")
    assert [int(line[9:]) for line in lines if line.startswith(b"Page-ID")] == list(
        range(200)
    )
    manifest_rows = (
        read_manifest(spark, str(tmp_path / "one")).select("file", "sha256").collect()
    )
    assert dict(manifest_rows) == {
        name: hashlib.sha256(data).hexdigest() for name, data in warc_files.items()
    }


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    # Simulate partial files from a run that failed before writing its manifest.
    for name in ("pages-00000-00000.warc.gz", "pages-00009-00000.warc.gz"):
        (tmp_path / name).write_bytes(b"half a file")
    write_archive(make_pages_df(spark, 10), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 10
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, 10), str(tmp_path))

    file = tmp_path / "pages-00000-00000.warc.gz"
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"200 OK", b"200 NO"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0
