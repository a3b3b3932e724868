"""Read and write quotes as JSON records, the interchange format used with other systems."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from ratehouse.functions.numbers import lenient_code, plain_rate
from ratehouse.functions.text import is_blank
from ratehouse.functions.times import epoch_or_iso_timestamp, to_epoch_millis
from ratehouse.schemas import (
    NAME_COLUMNS,
    PAYLOADS,
    RATE_COLUMNS,
    STAGING,
    table_schema,
)

ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
TIME_COLUMNS = ("close_date", "processed_at")
RECORDS_PER_FILE = 250_000

# Read values as strings and cast them later, so an invalid value does not affect other fields. Name
# columns are read as variants, since objects and arrays would otherwise be accepted as strings.
RECORD = table_schema(
    **{
        name: VariantType() if name in NAME_COLUMNS else StringType()
        for name in STAGING.names
    }
)

_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}
_STRICT_JSON = {"allowSingleQuotes": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Skip numbers followed by a colon: quoting them would turn them into valid keys.
_JSON_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"


class TimeEncoding(StrEnum):
    """Serialization format for dates and timestamps. Both formats are timezone-naive."""

    ISO = "iso"
    EPOCH = "epoch"


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads and add ``records``, null unless the JSON is a valid object array."""
    # Quote numbers to preserve their precision; Spark would otherwise parse them as doubles.
    quoted = F.regexp_replace(
        "payload", f"{_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}", '"$1$2"'
    )
    # Spark also accepts a single object or trailing content. To reject both, wrap the payload in an
    # outer array followed by a sentinel containing its checksum, which the payload cannot forge.
    checksum = F.md5("payload")
    wrapped = F.concat(F.lit("["), quoted, F.lit(',[{"seq":"'), checksum, F.lit('"}]]'))
    nested = F.from_json(wrapped, ArrayType(ArrayType(RECORD)), _STRICT_JSON)
    records = F.get("_nested", 0)
    is_complete = (F.size("_nested") == 2) & (
        F.get(F.get("_nested", 1), 0)["seq"] == checksum
    )
    is_valid = is_complete & F.forall(records, lambda record: record.isNotNull())
    # The explode blocks predicate pushdown, so each payload is parsed only once.
    deduplicated = payloads.dropDuplicates(["payload_id"])
    parsed = deduplicated.select("*", F.explode(F.array(nested)).alias("_nested"))
    return parsed.select(*PAYLOADS.names, F.when(is_valid, records).alias("records"))


def is_malformed_payload() -> Column:
    """Return whether a parsed payload is neither blank nor an array of records."""
    return (
        F.col("records").isNull() & F.col("payload").isNotNull() & ~is_blank("payload")
    )


def contains_key(key: str) -> Column:
    """Return whether any record in a parsed payload contains ``key``, even with a null value."""
    as_maps = F.from_json("payload", "array<map<string,string>>", _STRICT_JSON)
    has_value = F.exists("records", lambda record: record[key].isNotNull())
    return has_value | F.exists(as_maps, lambda record: F.map_contains_key(record, key))


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed payloads into one typed row per record, with a 1-based ``record_no``."""
    metadata_cols = [
        name for name in parsed.columns if name not in ("payload", "records")
    ]
    exploded = parsed.select(
        *metadata_cols, F.posexplode("records").alias("index", "record")
    )
    record_no = (F.col("index") + 1).alias("record_no")
    return exploded.select(
        *metadata_cols, record_no, *_parse_quote_columns(F.col("record"))
    )


def write_records(
    staged: DataFrame,
    folder: str,
    encoding: TimeEncoding,
    compression: str = "gzip",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write staged rows to a new directory as JSON Lines, including null fields.

    Every line repeats the keys, so the files are compressed unless ``compression`` is ``none``.
    Gzip files are not splittable, so each file is capped at ``records_per_file`` records.
    """
    times = {name: F.col(name).cast("timestamp_ntz") for name in TIME_COLUMNS}
    if TimeEncoding(encoding) is TimeEncoding.EPOCH:
        times = {name: to_epoch_millis(time) for name, time in times.items()}
    writer = (
        staged.select(*STAGING.names).withColumns(times).write.options(**_FAST_GZIP)
    )
    writer = writer.options(compression=compression, maxRecordsPerFile=records_per_file)
    writer.options(ignoreNullFields="false", timestampNTZFormat=ISO_TIME_FORMAT).json(
        folder
    )


def read_raw_records(
    spark: SparkSession, folder: str, fields: Sequence[str] = tuple(RECORD.names)
) -> DataFrame:
    """Read JSON Lines files, returning each line's raw ``json``, ``seq`` and untyped ``record``."""
    schema = StructType([field for field in RECORD if field.name in ("seq", *fields)])
    record = F.from_json("value", schema, _STRICT_JSON)
    lines = spark.read.text(folder).select(
        "value", F.explode(F.array(record)).alias("record")
    )
    seq = F.col("record.seq").try_cast("bigint").alias("seq")
    return lines.select(F.col("value").alias("json"), seq, "record")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read staged rows written by :func:`write_records`, in either time encoding."""
    return read_raw_records(spark, folder).select(
        "seq", *_parse_quote_columns(F.col("record"))
    )


def _parse_quote_columns(record: Column) -> list[Column]:
    return [
        epoch_or_iso_timestamp(record["close_date"]).cast("date").alias("close_date"),
        lenient_code(record["currency_code"]).alias("currency_code"),
        *(_scalar_to_string(record[name]).alias(name) for name in NAME_COLUMNS),
        *(plain_rate(record[name]).alias(name) for name in RATE_COLUMNS),
        epoch_or_iso_timestamp(record["processed_at"]).alias("processed_at"),
    ]


def _scalar_to_string(value: Column) -> Column:
    is_nested = F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
    return F.when(~is_nested, value.try_cast("string"))
