"""Generate small synthetic tables with many nulls, duplicates, ties, overlaps and malformed strings."""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from ratehouse.schemas import QUOTE, table_schema
from ratehouse.sources.snapshot import SNAPSHOT_SCHEMAS
from tests.builders import make_arrow_table, june

TYPES = ("A", "A", "A", "B", "B", " A", None)
SYMBOLS = ("USD", "USD", "USD", "USD\u00a0", "usd", "EUR", "", "\t", None)
RATES = (
    "1.5",
    "1.5",
    "1.53",
    "0.75",
    "3",
    "0.000001",
    "999999999.999999",
    "0",
    "-1",
    None,
)

_SCHEMAS = {
    **SNAPSHOT_SCHEMAS,
    "events": table_schema(
        event_id=LongType(),
        ts=TimestampNTZType(),
        user_id=LongType(),
        event_type=StringType(),
    ),
    "lineitem": table_schema(
        l_orderkey=LongType(),
        l_partkey=LongType(),
        l_suppkey=LongType(),
        l_linenumber=IntegerType(),
        l_quantity=DoubleType(),
        l_extendedprice=DoubleType(),
        l_shipdate=TimestampNTZType(),
    ),
}


def random_versions(
    random: Random, count: int, codes: int, days: int = 12
) -> list[tuple]:
    """Generate dimension rows with gaps, overlaps, empty validity intervals and wrong current flags."""
    versions = []
    for currency_id in random.sample(range(1, 5 * count), count):
        start = random.randint(1, days)
        end = random.choice(
            [None, june(start - 1), june(start), june(start + days // 3)]
        )
        attributes = random.choice(TYPES), random.choice(SYMBOLS)
        code = _maybe_null(random, random.randint(1, codes))
        is_current = random.choice([True, True, False, None])
        versions.append((currency_id, code, *attributes, june(start), end, is_current))
    return versions


def random_observations(
    random: Random, count: int, codes: int, days: int = 16
) -> list[tuple]:
    """Generate (day, code, type, symbol) rows in random date order."""
    return [
        (
            _maybe_null(random, june(random.randint(1, days))),
            _maybe_null(random, random.randint(1, codes)),
            random.choice(TYPES),
            random.choice(SYMBOLS),
        )
        for _ in range(count)
    ]


def write_snapshot(folder: Path, tables: dict[str, list]) -> str:
    """Write a Parquet snapshot. Tables missing from ``tables`` are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def random_snapshot(random: Random) -> dict[str, list]:
    """Generate rows for every snapshot table, keyed by table name."""
    fetches = [
        (
            fetch_id,
            june(random.randint(-3, 8)),
            _random_timestamp(random, fetch_id),
            status,
        )
        for fetch_id, status in enumerate(
            random.choices([200] * 6 + [404, 503, None], k=40)
        )
    ]
    return {
        "file_fetches": fetches,
        "quote_lines": [
            (fetch_id, 3 * i, _random_line(random, day))
            for fetch_id, day, *_ in [*fetches, (99, june(1))]
            for i in range(random.choice([0, 1, 8, 12]))
        ],
        "staged_quotes": [
            (
                7 * seq,
                *observation,
                *random.choices(RATES, k=4),
                _maybe_null(random, _random_timestamp(random)),
            )
            for seq, observation in enumerate(
                random_observations(random, 400, codes=14, days=24)
            )
        ],
        "closing_quotes": _random_closing_quotes(random),
        "currency_versions": [
            *random_versions(random, 40, codes=10, days=20),
            (1000, 1, "A", "USD", june(-40), None, True),
        ],
        "quote_payloads": _with_duplicates(
            random, [_random_payload(random, payload_id) for payload_id in range(40)]
        ),
        "import_invoices": _with_duplicates(
            random, [_random_invoice(random, n) for n in range(300)]
        ),
        "events": [
            (
                seq,
                day and datetime(2025, 6, day.day, random.randint(0, 2)),
                user_id,
                symbol,
            )
            for seq, (day, user_id, _, symbol) in enumerate(
                random_observations(random, 300, 6)
            )
        ],
        "lineitem": [_random_shipment(random) for _ in range(300)],
    }


def _maybe_null(random, value):
    return None if random.random() < 0.05 else value


def _with_duplicates(random, rows):
    return rows + random.choices(rows, k=len(rows) // 5)


def _random_timestamp(random, day=None):
    day = random.randint(1, 24) if day is None else day
    return datetime(2025, 6, 1) + timedelta(
        days=day, microseconds=random.randrange(86400 * 10**6)
    )


def _random_closing_quotes(random):
    quotes = []
    for code in range(1, 13):
        rates = random.choices(RATES, k=4)
        for day in range(-30, 20):
            if code <= 4:
                rates = [f"{random.uniform(1.48, 1.52):.6f}" for _ in rates]
            elif random.random() < 0.4:
                rates = random.choices(RATES, k=4)
            if day % 9 and (code == 1 or random.random() < 0.9):
                quotes.append(
                    (
                        june(day),
                        code,
                        *rates,
                        _maybe_null(random, _random_timestamp(random)),
                    )
                )
    return quotes


def _random_line(random, day):
    if random.random() < 0.08:
        return random.choice(["", " \t", "\u2003"])
    day += timedelta(days=random.choice([0] * 9 + [-1]))
    fields = [
        random.choice(
            [f"{day:%d/%m/%Y}", f" {day.day}/{day.month}/{day.year}", day.isoformat()]
        ),
        f"{random.randint(1, 14):03d}",
        random.choice(TYPES) or "",
        random.choice(SYMBOLS) or "",
        *random.choices(["1,5", "1,50", "1.234,5", " -2 ", "", "0,0000005"], k=4),
    ]
    if random.random() < 0.04:
        fields[random.randrange(8)] = random.choice(
            ["x", "1;2", "31/06/2025", "1.000.000.000"]
        )
    return ";".join(fields)


def _random_payload(random, payload_id):
    day = june(random.randint(15, 22))
    epoch_millis = (day - datetime(1970, 1, 1).date()).days * 86_400_000
    timestamps = random.choice(
        [[], [None, "pending", epoch_millis + 5, f"{day}T14:00:01.250"]]
    )
    records = []
    for _ in range(random.randint(0, 6)):
        values = [
            random.choice(
                [epoch_millis, f"{day}T23:59:59.000", epoch_millis - 1, None]
            ),
            random.choice([1, 2, "003", "4.0", 5.9, "x", None]),
            random.choice(TYPES),
            random.choice(SYMBOLS),
            *random.choices([1.5, "2.25", 1e-3, 1e12, "n/d", None], k=4),
        ]
        record = dict(zip(QUOTE.names, values))
        if timestamps and random.random() < 0.7:
            record["processed_at"] = random.choice(timestamps)
        records.append(record)
    text = json.dumps(records)
    payload = random.choice([text] * 10 + [text[:-1], " ", None, '{"error": "busy"}'])
    return payload_id, day, _random_timestamp(random), payload


def _random_invoice(random, invoice_id):
    day = random.randint(-35, 25)
    values = (
        random.randint(1, 6),
        random.randint(1, 14),
        june(day),
        random.choice([None, june(day + random.randint(-5, 40))]),
        random.randint(-3, 9),
        random.choice(["0.01", "10.05", "-7.33", "0", "1234567890123.45"]),
    )
    return (
        invoice_id,
        *(_maybe_null(random, value) for value in values),
        _random_timestamp(random),
    )


def _random_shipment(random):
    values = (
        random.randint(1, 4),
        random.randint(1, 4),
        random.randint(1, 2),
        random.choice([1.0, 2.0, float("nan")]),
        random.choice([5.0, 6.0]),
        datetime(random.choice([1998, 1999]), 1, 1),
    )
    return random.randint(1, 2), *(_maybe_null(random, value) for value in values)
