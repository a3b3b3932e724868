"""Currency dimension joins. The fact table stores the currency code, not the surrogate key."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, LongType, StringType

from ratehouse.operators.validity import HistorySpec, get_current_versions, with_version
from ratehouse.schemas import NAME_COLUMNS, table_schema

CURRENCY = HistorySpec(
    keys=("currency_code",), tracked=NAME_COLUMNS, id_column="currency_id"
)

# Schema of the daily currency observations that streaming jobs store to rebuild SCD history.
ENTRIES = table_schema(
    currency_code=LongType(),
    effective_date=DateType(),
    **dict.fromkeys(NAME_COLUMNS, StringType()),
    seen=LongType(),
)


def with_currency(quotes: DataFrame, dimension: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from the currency version in effect on each quote's closing date."""
    joined = with_version(quotes, dimension, CURRENCY.only(*columns), "close_date")
    return joined.select(*quotes.columns, *(f"version.{name}" for name in columns))


def with_current_currency(
    quotes: DataFrame, dimension: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from the current version of each quote's currency."""
    current = get_current_versions(dimension, CURRENCY).select(
        "currency_code", *columns
    )
    return quotes.join(current, "currency_code", "left").select(
        *quotes.columns, *columns
    )
