"""The three validation views, defined in SQL so they can persist in the catalog for any client."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratehouse.schemas import RATE_COLUMNS
from ratehouse.warehouse.layout import Warehouse
from ratehouse.warehouse.tables import sql_string_literal

_ACTIVE_VERSIONS_SQL = """
    SELECT zeroifnull(sum(versions)) AS total_versions,
           zeroifnull(sum(active)) AS active_versions,
           zeroifnull(sum(closed)) AS closed_versions,
           count(currency_code) AS currency_codes,
           count_if(currency_code IS NOT NULL AND active > 0) AS active_codes
    FROM (
        SELECT currency_code,
               count(*) AS versions,
               count_if(is_current) AS active,
               count_if(NOT is_current) AS closed
        FROM {table}
        GROUP BY currency_code
    )
"""

# The window runs over one row per day.
_ROWS_PER_DAY_SQL = """
    SELECT close_date,
           row_count,
           sum(row_count) OVER by_day AS running_total,
           row_count - lag(row_count) OVER by_day AS row_change
    FROM (SELECT close_date, count(*) AS row_count FROM {table} GROUP BY close_date)
    WINDOW by_day AS (ORDER BY close_date)
"""


def count_active_versions(dimension: DataFrame) -> DataFrame:
    """Return one row with the dimension's total and active version and currency code counts."""
    return dimension.sparkSession.sql(_ACTIVE_VERSIONS_SQL, table=dimension)


def count_rows_per_day(quotes: DataFrame) -> DataFrame:
    """Return each date's row count, running total and change from the previous date with rows."""
    return quotes.sparkSession.sql(_ROWS_PER_DAY_SQL, table=quotes)


def count_nulls_and_zeros(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    zero_checked: Sequence[str] = RATE_COLUMNS,
) -> DataFrame:
    """Count nulls per column, and zeros for the ``zero_checked`` columns, in a single scan."""
    query = _build_null_and_zero_counts_sql(columns or df.columns, zero_checked)
    return df.sparkSession.sql(query, table=df)


def publish_validation_views(warehouse: Warehouse) -> list[str]:
    """Create the views in the warehouse and return their names. The views reflect later loads."""
    fact = warehouse.fact
    dimension = warehouse.dimension
    views = {
        "dimension_active_count": (_ACTIVE_VERSIONS_SQL, dimension),
        "fact_rows_per_day": (_ROWS_PER_DAY_SQL, fact),
        "load_quality_nulls_zeros": (
            _build_null_and_zero_counts_sql(fact.schema.names, RATE_COLUMNS),
            fact,
        ),
    }
    for name, (query, table) in views.items():
        definition = query.format(table=table.name)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.qualified(name)} AS {definition}"
        )
    return [warehouse.qualified(name) for name in views]


def _build_null_and_zero_counts_sql(
    columns: Sequence[str], zero_checked: Sequence[str]
) -> str:
    def build_counts_struct(name: str) -> str:
        zero_count_sql = (
            f"count_if(`{name}` = 0)"
            if name in zero_checked
            else "CAST(NULL AS BIGINT)"
        )
        return (
            f"struct({sql_string_literal(name)} AS column_name, count(*) AS row_count, "
            f"count_if(`{name}` IS NULL) AS null_count, {zero_count_sql} AS zero_count)"
        )

    structs_sql = ", ".join(build_counts_struct(name) for name in columns)
    return f"SELECT inline(counts) FROM (SELECT array({structs_sql}) AS counts FROM {{table}})"
