"""Check every snapshot query that has a SQL equivalent against DuckDB on the same tables."""

import pytest

from ratehouse.cli import get_snapshot_queries
from ratehouse.plans import sql as plans_sql
from ratehouse.quality import sql as quality_sql
from ratehouse.reports import sql as reports_sql
from ratehouse.sources import sql as sources_sql
from tests.snapshots import assert_matches_sql

QUERIES = get_snapshot_queries()
STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in QUERIES
    for module in (sources_sql, plans_sql, quality_sql, reports_sql)
    if hasattr(module, f"{name.upper()}_SQL")
}
PROPERTY_TESTED_QUERIES = {
    "approx_distinct_currencies",
    "approx_frequent_currencies",
    "approx_rate_change_quantiles",
    "currency_behaviour_clusters",
    "json_records_export",
    "price_list_update",
    "rate_forecast",
    "resale_price_update",
    "suspect_quote_scores",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, any_snapshot, name):
    assert_matches_sql(
        QUERIES[name](spark, any_snapshot), STATEMENTS[name], any_snapshot
    )


def test_every_query_has_sql_or_property_test():
    assert set(QUERIES) - set(STATEMENTS) == PROPERTY_TESTED_QUERIES
