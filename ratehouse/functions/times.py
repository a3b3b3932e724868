"""Date and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratehouse.functions.binding import let
from ratehouse.functions.numbers import whole_number
from ratehouse.functions.text import extract_full_match

# Time zone of the tables' local timestamps, and the suffix after yyyyMMdd in file names.
MARKET_ZONE = "America/Sao_Paulo"
FILE_SUFFIX = ".csv"

# Epoch milliseconds of 0001-01-01 00:00 and of 9999-12-31 23:59:59.999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

_EPOCH = datetime(1970, 1, 1)
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def to_market_time(instant: datetime) -> datetime:
    """Convert ``instant`` to naive market time, truncated to seconds. Treat naive input as UTC."""
    aware = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return aware.astimezone(ZoneInfo(MARKET_ZONE)).replace(tzinfo=None, microsecond=0)


def date_literal(day: date) -> Column:
    """Build a date literal. Plain ``lit`` fails on years below 1000, which occur in dirty data."""
    return F.lit(day.isoformat()).cast("date")


def in_date_range(day: str, start: date, end: date) -> Column:
    """Check whether column ``day`` is between ``start`` and ``end``, inclusive."""
    return F.col(day).between(date_literal(start), date_literal(end))


def in_dates(day: str, dates: Sequence[date | None]) -> Column:
    """Check whether column ``day`` is in ``dates``. The predicate supports partition pruning."""
    literals = ", ".join(f"DATE '{value.isoformat()}'" for value in dates if value)
    is_listed = (
        F.expr(f"{day} IS NOT NULL AND {day} IN ({literals})")
        if literals
        else F.lit(False)
    )
    return is_listed | F.col(day).isNull() if None in dates else is_listed


def timestamp_literal(naive_datetime: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the host's time zone."""
    return F.lit(naive_datetime.isoformat()).cast("timestamp_ntz")


def market_time(utc: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to local market time, truncated to seconds."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(MARKET_ZONE), utc)
    return F.timestamp_add(
        "SECOND", F.floor(_epoch_seconds(local)), timestamp_literal(_EPOCH)
    )


def to_epoch_millis(timestamp: Column) -> Column:
    """Convert a date or ``timestamp_ntz`` to epoch milliseconds, rounding down."""
    return F.floor(_epoch_seconds(timestamp.cast("timestamp_ntz")) * 1000).cast(
        "bigint"
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``. Return null outside years 1 to 9999."""
    return F.when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS),
        F.timestamp_add("MILLISECOND", millis, timestamp_literal(_EPOCH)),
    )


def epoch_or_iso_timestamp(text: Column | str) -> Column:
    """Parse integer epoch milliseconds or an ISO timestamp with no time zone; null if invalid."""
    iso_text = extract_full_match(text, rf"{_ISO_DATE}(?:[T ]{_ISO_TIME})?")
    epoch_ts = let(whole_number(text), from_epoch_millis)
    # Checking the format first is much cheaper than a failed cast, which throws internally.
    return F.when(
        F.like(text, F.lit("%-%-%")), iso_text.try_cast("timestamp_ntz")
    ).otherwise(epoch_ts)


def day_first_date(text: Column | str) -> Column:
    """Parse a ``d/M/yyyy`` or ``yyyy-MM-dd`` date; null if invalid. Month-first is never tried."""
    date_text = extract_full_match(text, rf"\d\d?/\d\d?/{_YEAR}|{_ISO_DATE}")
    return F.array_join(F.reverse(F.split(date_text, "/")), "-").try_cast("date")


def day_file_name(day: Column) -> Column:
    """Return the file name for a date, such as ``20250623.csv``."""
    return F.concat(F.translate(day.cast("string"), "-", ""), F.lit(FILE_SUFFIX))


def day_of_file(name: Column) -> Column:
    """Parse the date from a ``yyyyMMdd.csv`` file name; null if the date is invalid."""
    year = name.substr(1, 4)
    month = name.substr(5, 2)
    day = name.substr(7, 2)
    return F.concat_ws("-", year, month, day).try_cast("date")


def explode_date_range(start: Column | date, end: Column | date) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive; no rows if ``start > end``."""
    start, end = (
        date_literal(day) if isinstance(day, date) else day for day in (start, end)
    )
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def _epoch_seconds(timestamp: Column) -> Column:
    # Use subtraction because unix_micros and date_trunc depend on the session time zone.
    return (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)")
