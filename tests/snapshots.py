"""The shared test tables, and comparing a result with DuckDB's answer over them."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def snapshot(name: str) -> str:
    """One folder of test tables, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, folder: str) -> pa.Table:
    """The result of DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Same columns, types and rows, in any order. Only doubles may differ, in their last digits."""
    actual = result.toArrow()
    expected = run_sql(sql, folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    for found, wanted in zip(
        *(table.sort_by(exact).to_pylist() for table in (actual, expected))
    ):
        assert all(
            map(_values_match, found.values(), wanted.values())
        ), f"{found} != {wanted}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
