"""Write and read web pages as sharded WARC archives.

Output is deterministic and independent of input partitioning and run time. Each file is written
under a temporary name and then renamed, so task retries are idempotent.
Writing the manifest commits the archive, and readers open only the files listed there.
"""

import gzip
import hashlib
import io
import math
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.folders import Folder
from ratehouse.llm.batches import map_rows
from ratehouse.llm.columns import bucket_index
from ratehouse.llm.warc_format import Record, format_record, parse_records
from ratehouse.operators.joins import broadcast_if_small, null_safe_join
from ratehouse.session import pin
from ratehouse.task_files import resolve_filesystem, write_file_atomically

UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)

_MANIFEST_DIR = "manifest"
_MANIFEST_SCHEMA = """file string, n_records long, n_bytes long, sha256 string, first_page_id long,
    last_page_id long"""
_RECORD_SCHEMA = """page_id long, url string, payload_bytes long, payload_digest string, payload binary,
    refers_to long, refers_to_url string, record_type string, file string"""
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime = UNKNOWN_TIME,
    file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 1000,
    shards: int | None = None,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``), ordered by ``page_id``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    gets a response record and the others get revisit records. Each record is one gzip member, and
    files roll over before they would exceed ``file_bytes``. ``shards`` defaults to the square root
    of the total size in megabytes.

    A null ``html`` is an empty payload, a missing ``url`` becomes ``urn:page:<id>``, and whitespace
    in URLs is percent-encoded. A null ``page_id`` sorts first and is never a revisit target.
    Duplicate rows are kept. Raises FileExistsError if ``location`` already contains an archive.
    """
    folder = Folder(pages.sparkSession, location)
    if folder.exists(_MANIFEST_DIR):
        raise FileExistsError(f"{location} holds an archive already")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.length(payload).alias("payload_bytes"),
        F.sha1(payload).alias("payload_digest"),
        payload.alias("payload"),
    )
    metadata = pin(records.drop("payload"))
    bounds = _compute_shard_bounds(metadata, shards)
    ordered = (
        _mark_revisits(
            records, metadata.filter(F.col("payload_bytes") >= min_revisit_bytes)
        )
        .select(bucket_index(F.col("page_id"), bounds).alias("shard"), *Record._fields)
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "url", "payload_digest")
    )
    root = folder.absolute_location
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, members in groupby(
            _roll_files(rows, warc_date, file_bytes), itemgetter(0)
        ):
            yield _write_file(root, name, members)

    with folder.work_area() as staging_dir:
        map_rows(ordered, write_shard, _MANIFEST_SCHEMA).write.json(
            f"{root}/{staging_dir}/{_MANIFEST_DIR}"
        )
        folder.rename(f"{staging_dir}/{_MANIFEST_DIR}", _MANIFEST_DIR)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per archive file, with its size, SHA-256 checksum and page id range."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{location}/{_MANIFEST_DIR}")


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read all records of an archive. Missing or corrupt records fail the job."""
    root = Folder(spark, location).absolute_location

    def read_files(files: Iterator[tuple]) -> Iterator[tuple]:
        fs, path = resolve_filesystem(root)
        for name, expected in files:
            count = 0
            with io.BufferedReader(
                fs.open_input_stream(f"{path}/{name}", "gzip")
            ) as stream:
                for count, record in enumerate(parse_records(stream), 1):
                    yield *record, (
                        "revisit" if record.payload is None else "response"
                    ), name
            if count != expected:
                raise ValueError(
                    f"{name} has {count} records, but the manifest says {expected}"
                )

    files = read_manifest(spark, location).select("file", "n_records")
    return map_rows(
        files.repartitionByRange(max(files.count(), 1), "file"),
        read_files,
        _RECORD_SCHEMA,
    )


def _compute_shard_bounds(metadata: DataFrame, shards: int | None) -> list[int]:
    """Return page id boundaries that split the records into ranges of roughly equal byte size.

    Spark's range partitioner samples randomly, so this uses a deterministic, size-weighted hash
    sample instead.
    """
    size = F.col("payload_bytes").cast("long") + _HEADER_BYTES
    total_bytes = metadata.agg(F.sum(size)).first()[0] or 1
    shards = shards or math.ceil(math.sqrt(total_bytes / 1e6))
    bytes_per_sample = max(total_bytes // (shards * _SAMPLES_PER_SHARD), 1)
    sampled = metadata.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < size
    )
    page_ids = sorted(
        row.page_id for row in sampled.select("page_id").dropna().distinct().collect()
    )
    return sorted(
        {page_ids[len(page_ids) * i // shards] for i in range(1, shards) if page_ids}
    )


def _mark_revisits(records: DataFrame, candidates: DataFrame) -> DataFrame:
    originals = pin(
        candidates.groupBy("payload_digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    # Count a long URL as several narrow rows when estimating the broadcast size.
    row_weight = 2 + F.zeroifnull(F.octet_length("original.url")) / 32
    weighted_count = originals.agg(F.zeroifnull(F.ceil(F.sum(row_weight)))).first()[0]
    original_id = F.col("original.page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    joined = null_safe_join(
        records, broadcast_if_small(originals, weighted_count), ["payload_digest"]
    )
    return joined.withColumns(
        {
            "payload": F.when(~is_revisit, F.col("payload")),
            "refers_to": F.when(is_revisit, original_id),
            "refers_to_url": F.when(is_revisit, F.col("original.url")),
        }
    )


def _roll_files(
    rows: Iterator[tuple], warc_date: str, file_bytes: int
) -> Iterator[tuple]:
    """Yield (file name, page id, gzip member) for each sorted (shard, *record) row."""
    for shard, records in groupby(rows, itemgetter(0)):
        part = size = 0
        for _, *fields in records:
            record = Record(*fields)
            member = gzip.compress(
                format_record(record, warc_date), compresslevel=6, mtime=0
            )
            if size and size + len(member) > file_bytes:
                part, size = part + 1, 0
            size += len(member)
            yield f"pages-{shard:05d}-{part:05d}.warc.gz", record.page_id, member


def _write_file(root: str, name: str, members: Iterator[tuple]) -> tuple:
    """Write one file and return its manifest row."""
    checksum, count, size, first_id, last_id = hashlib.sha256(), 0, 0, None, None

    def stream_and_track_stats() -> Iterator[bytes]:
        nonlocal count, size, first_id, last_id
        for _, last_id, member in members:
            checksum.update(member)
            count, size = count + 1, size + len(member)
            first_id = last_id if first_id is None else first_id
            yield member

    write_file_atomically(f"{root}/{name}", stream_and_track_stats())
    return name, count, size, checksum.hexdigest(), first_id, last_id
