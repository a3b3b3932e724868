"""Explicit schemas for all tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RATE = DecimalType(15, 6)
MONEY = DecimalType(38, 2)

# Home currency per unit (buy, sell), then the parity against the dollar (buy, sell).
RATE_COLUMNS = ("buy_rate", "sell_rate", "buy_parity", "sell_parity")
# Attributes tracked by the currency dimension.
NAME_COLUMNS = ("currency_type", "symbol")
QUOTE_KEY = ("close_date", "currency_code")


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_KEY_FIELDS = {"close_date": DateType(), "currency_code": LongType()}
_NAME_FIELDS = dict.fromkeys(NAME_COLUMNS, StringType())
_RATE_FIELDS = dict.fromkeys(RATE_COLUMNS, RATE)

# The eight fields of a line in a daily file, in file order.
QUOTE = table_schema(**_KEY_FIELDS, **_NAME_FIELDS, **_RATE_FIELDS)

STAGING = table_schema(
    seq=LongType(),
    **_KEY_FIELDS,
    **_NAME_FIELDS,
    **_RATE_FIELDS,
    processed_at=TimestampNTZType(),
)

FACT = table_schema(**_KEY_FIELDS, **_RATE_FIELDS, processed_at=TimestampNTZType())

DIMENSION = table_schema(
    currency_id=LongType(),
    currency_code=LongType(),
    **_NAME_FIELDS,
    valid_from=DateType(),
    valid_to=DateType(),
    is_current=BooleanType(),
)

FETCHES = table_schema(
    fetch_id=LongType(),
    run_date=DateType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
)

LINES = table_schema(fetch_id=LongType(), line_no=LongType(), line=StringType())

PAYLOADS = table_schema(
    payload_id=LongType(),
    run_date=DateType(),
    received_at=TimestampNTZType(),
    payload=StringType(),
)

INVOICES = table_schema(
    invoice_id=LongType(),
    product_id=LongType(),
    currency_code=LongType(),
    invoice_date=DateType(),
    paid_date=DateType(),
    quantity=IntegerType(),
    amount=DecimalType(15, 2),
    booked_at=TimestampNTZType(),
)

PRICE_LIST = table_schema(
    product_id=LongType(), price=DecimalType(15, 2), priced_on=DateType()
)

FILE_LOG = table_schema(
    run_date=DateType(),
    fetch_id=LongType(),
    fetched_at=TimestampNTZType(),
    on_date_lines=LongType(),
    off_date_lines=LongType(),
    bad_lines=LongType(),
    verdict=StringType(),
)

DAILY_RUNS = table_schema(
    run_date=DateType(), fetch_id=LongType(), effective_date=DateType()
)

QUARANTINE = table_schema(
    run_date=DateType(),
    fetch_id=LongType(),
    line_no=LongType(),
    line=StringType(),
    field_count=IntegerType(),
    reason=StringType(),
)

BACKDATED_CHANGES = table_schema(
    effective_date=DateType(),
    currency_code=LongType(),
    **_NAME_FIELDS,
    covering_id=LongType(),
    latest_start=DateType(),
)
