"""Tests for JSON record parsing and export. Payloads are synthetic, some deliberately malformed."""

import gzip
import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratehouse import schemas
from ratehouse.plans.fact import PayloadReport, load_payloads
from ratehouse.sources.json_records import (
    TimeEncoding,
    is_malformed_payload,
    parse_payloads,
    read_records,
    explode_records,
    write_records,
)
from ratehouse.sources.queries import json_records_export
from ratehouse.sources.snapshot import read_table, write_table
from tests.builders import to_multiset, make_df, june

RECEIVED_AT = datetime(2025, 6, 3, 1, 30, 0, 500000)


def make_payloads_df(spark, payloads):
    rows = [
        (payload_id, june(2), RECEIVED_AT, text)
        for payload_id, text in enumerate(payloads)
    ]
    return make_df(spark, schemas.PAYLOADS, rows + rows[:1])


def test_payload_must_be_complete_array_of_objects(spark):
    malformed = [
        '{"a": 1}',
        '[{"a": 1}',
        '[{"a": 1}] x',
        "[{}],[{}]",
        "[{}, null]",
        "[1]",
        "[[]]",
    ]
    malformed += ["[{'a': 1}]", '[{"a": 007}]', "null", '"[]"']
    malformed += ["[{1:2}]", "[{1.5 :2}]", '[{"currency_code":1}],[]] junk']
    parsed_df = parse_payloads(
        make_payloads_df(spark, [" [{}]\n", "[]", " \t", None, *malformed])
    )
    assert to_multiset(
        parsed_df.filter(is_malformed_payload()), "payload"
    ) == to_multiset((text,) for text in malformed)
    assert to_multiset(
        explode_records(parsed_df), "payload_id", "record_no"
    ) == to_multiset([(0, 1)])


def test_parses_numbers_exactly_and_nulls_only_invalid_fields(spark):
    payload = r"""[
        {"close_date": 1748908799999, "currency_code": 42.9, "currency_type": " A",
         "symbol": "1.50 \"é\" \\", "buy_rate": 0.12345649999999999999, "sell_rate": "1.5e2",
         "buy_parity": 1e9, "sell_parity": {"value": 1}, "note": [1, {"symbol": "x"}]},
        {"currency_code": "x", "processed_at": "2025-03-09T02:30:00.123"}
    ]"""
    records_df = explode_records(parse_payloads(make_payloads_df(spark, [payload])))
    assert to_multiset(
        records_df, "record_no", *schemas.QUOTE.names, "processed_at"
    ) == to_multiset(
        [
            (
                1,
                june(2),
                42,
                " A",
                '1.50 "é" \\',
                Decimal("0.123456"),
                150,
                None,
                None,
                None,
            ),
            (2, *[None] * 8, datetime(2025, 3, 9, 2, 30, 0, 123000)),
        ]
    )


def test_nulls_nested_values_in_string_fields_and_truncates_codes(spark):
    payload = """[
        {"symbol": {"a": 1}, "currency_type": [1], "currency_code": 0.99999999999999999999e0},
        {"symbol": "{}", "currency_type": null, "currency_code": -42.99999999999999999999E1},
        {"currency_code": 1e-10000, "sell_rate": 1e-99999999999999999999},
        {"currency_code": 1e99999, "sell_rate": 0.00123456549e3}
    ]"""
    records_df = explode_records(parse_payloads(make_payloads_df(spark, [payload])))
    assert to_multiset(
        records_df, "symbol", "currency_type", "currency_code", "sell_rate"
    ) == to_multiset(
        [
            (None, None, 0, None),
            ("{}", None, -429, None),
            (None, None, 0, 0),
            (None, None, None, Decimal("1.234565")),
        ]
    )


def test_parses_long_escaped_string_without_truncation(spark):
    symbol = 'a"\\' * 100_000
    records_df = explode_records(
        parse_payloads(make_payloads_df(spark, [json.dumps([{"symbol": symbol}])]))
    )
    assert records_df.first().symbol == symbol


def test_defaults_processed_at_only_when_no_record_in_payload_has_it(spark, warehouse):
    def make_record(code, **overrides):
        return {"close_date": "2025-06-02T10:00:00", "currency_code": code, **overrides}

    batches = [
        [make_record(1), make_record(None), make_record(9, close_date="2025-06-01")],
        [make_record(2), make_record("x", processed_at=None)],
        [make_record(3, note={"processed_at": 0})],
    ]
    payloads = [*map(json.dumps, batches), "[{"]
    for _ in range(2):
        assert load_payloads(
            warehouse, make_payloads_df(spark, payloads)
        ) == PayloadReport(3, 3, 1)

    local_received_at = datetime(2025, 6, 2, 22, 30)
    assert to_multiset(
        warehouse.fact.read(), "currency_code", "processed_at"
    ) == to_multiset([(1, local_received_at), (2, None), (3, local_received_at)])
    assert to_multiset(
        spark.table(warehouse.qualified("unreadable_payloads")), "payload"
    ) == to_multiset([("[{",)])


@pytest.mark.parametrize("encoding", TimeEncoding)
def test_records_round_trip(spark, tmp_path, encoding):
    rates = ("999999999.999999", "0.000001", "0", "-1.5")
    rows = [
        (
            2**62,
            june(2),
            2**60 + 1,
            " A\t",
            'a"\\\n\u2028\U0001f4b1',
            *rates,
            RECEIVED_AT,
        ),
        (2, None, None, "", None, None, None, None, None, datetime(2025, 3, 9, 2, 30)),
        (3,),
    ]
    staged_df = make_df(spark, schemas.STAGING, rows)
    write_records(staged_df, str(tmp_path / "records"), encoding)
    assert to_multiset(read_records(spark, str(tmp_path / "records"))) == to_multiset(
        staged_df
    )


def test_export_decodes_to_staged_rows_with_standard_json_parser(spark, any_snapshot):
    exported_by_seq = {
        row.seq: row for row in json_records_export(spark, any_snapshot).collect()
    }
    staged_rows = read_table(spark, any_snapshot, "staged_quotes").toArrow().to_pylist()
    assert len(exported_by_seq) == len(staged_rows)
    for row in staged_rows:
        iso_row = dict(row)
        epoch_row = dict(row)
        actual = exported_by_seq[row["seq"]]
        for name in ("close_date", "processed_at"):
            if row[name]:
                ts = datetime.fromisoformat(row[name].isoformat())
                iso_row[name] = ts.isoformat(timespec="milliseconds")
                epoch_row[name] = (ts - datetime(1970, 1, 1)) // (1000 * ts.resolution)
            assert (actual[f"{name}_iso"], actual[f"{name}_ms"]) == (
                iso_row[name],
                epoch_row[name],
            )
        assert json.loads(actual.iso_json, parse_float=Decimal) == iso_row
        assert json.loads(actual.epoch_json, parse_float=Decimal) == epoch_row


def many_quotes(spark):
    rows = [
        (seq, june(2), seq % 50, "A", "AAA", seq, seq, 1, 1, RECEIVED_AT)
        for seq in range(2000)
    ]
    return make_df(spark, schemas.STAGING, rows).coalesce(1)


@pytest.mark.parametrize("encoding", TimeEncoding)
def test_write_records_compresses_by_default(spark, tmp_path, encoding):
    output_dir = tmp_path / "records"
    write_records(many_quotes(spark), str(output_dir), encoding)
    uncompressed_size = sum(
        len(line.value) for line in spark.read.text(str(output_dir)).collect()
    )
    assert (
        sum(file.stat().st_size for file in output_dir.glob("part-*"))
        < uncompressed_size / 5
    )


def test_compressed_files_respect_record_limit_and_match_uncompressed_output(
    spark, tmp_path
):
    staged_df = many_quotes(spark)
    write_records(
        staged_df, str(tmp_path / "packed"), TimeEncoding.ISO, records_per_file=500
    )
    write_records(
        staged_df, str(tmp_path / "plain"), TimeEncoding.ISO, compression="none"
    )
    decompressed = [
        gzip.decompress(file.read_bytes())
        for file in sorted(tmp_path.glob("packed/*.gz"))
    ]
    (uncompressed_file,) = tmp_path.glob("plain/*.json")
    assert [content.count(b"\n") for content in decompressed] == [500] * 4
    assert b"".join(decompressed) == uncompressed_file.read_bytes()


def test_large_export_joins_iso_and_epoch_records_with_more_tasks(
    spark, tmp_path, configure
):
    write_table(many_quotes(spark), str(tmp_path), "staged_quotes")
    expected = to_multiset(json_records_export(spark, str(tmp_path)))
    configure(
        {
            "spark.ratehouse.rowsPerTask": "200",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    exported_df = json_records_export(spark, str(tmp_path))
    assert (
        max(
            to_multiset(
                exported_df.select(F.spark_partition_id().alias("task"))
            ).values()
        )
        < 200
    )
    assert to_multiset(exported_df) == expected
