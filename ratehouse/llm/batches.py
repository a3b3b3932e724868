"""Helpers for running Python functions on executors over size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ratehouse.operators.joins import unused_column_name

BATCH_BYTES = 512 << 10
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def add_columns(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each row's ``inputs``.

    Array columns are passed as NumPy arrays.
    """
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns):
        results = [compute(*values) for values in zip(*map(_to_python_values, columns))]
        return _to_batch(results, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it per field reference.
    compute_udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    result_col = unused_column_name(rows, "computed")
    fields = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        rows.withColumn(result_col, compute_udf(*inputs))
        .withColumns(fields)
        .drop(result_col)
    )


def map_rows(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of tuples, in row order."""
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*map(_to_python_values, batch.columns))
        )
        results, buffered_bytes = [], 0
        for result in transform(input_rows):
            results.append(result)
            buffered_bytes += sum(map(_estimate_bytes, result))
            if buffered_bytes >= BATCH_BYTES:
                yield _to_batch(results, arrow_schema)
                results, buffered_bytes = [], 0
        if results:
            yield _to_batch(results, arrow_schema)

    return rows.mapInArrow(transform_batches, spark_schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default assumes narrow rows."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def _to_python_values(column: pa.Array) -> Sequence:
    if pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _to_batch(results: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in results], field.type)
        for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def _estimate_bytes(value: object) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes
    return len(value) if isinstance(value, (bytes, str)) else 32
