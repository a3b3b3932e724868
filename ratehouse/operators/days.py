"""Date lookups and filters. Even a large table has few enough dates to collect or broadcast."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_date_bounds(df: DataFrame, date_col: str = "close_date") -> tuple[date, date]:
    """Return the minimum and maximum of ``date_col``, or an empty range if there are no dates."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return (min_date, max_date) if min_date else (date.max, date.min)


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[date | None]:
    """Collect the distinct values of ``date_col``, at most one per calendar day."""
    return [value for (value,) in df.select(date_col).distinct().collect()]


def filter_to_matching_dates(
    df: DataFrame, other_df: DataFrame, date_col: str = "close_date"
) -> DataFrame:
    """Keep rows whose ``date_col`` occurs in ``other_df``, without shuffling ``df``."""
    return df.join(
        F.broadcast(other_df.select(date_col).distinct()), date_col, "left_semi"
    )
