"""Data quality checks that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.constraints import find_key_violations
from ratehouse.operators.validity import find_history_issues
from ratehouse.quality import audits, series, views
from ratehouse.schemas import QUOTE_KEY, RATE_COLUMNS
from ratehouse.sources.snapshot import read_table, read_tables
from ratehouse.warehouse.currencies import CURRENCY


def dimension_active_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count active and total currency versions and register a temp view of the same name."""
    counts = views.count_active_versions(read_table(spark, folder, "currency_versions"))
    return _as_view(counts, "dimension_active_count")


def fact_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows per date and register a temp view of the same name."""
    counts = views.count_rows_per_day(read_table(spark, folder, "closing_quotes"))
    return _as_view(counts, "fact_rows_per_day")


def load_quality_nulls_zeros(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and zeros per fact column and register a temp view of the same name."""
    counts = views.count_nulls_and_zeros(read_table(spark, folder, "closing_quotes"))
    return _as_view(counts, "load_quality_nulls_zeros")


def fact_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged rows that violate the fact table's primary key, grouped by key."""
    staged = read_table(spark, folder, "staged_quotes")
    violations = find_key_violations(
        staged, QUOTE_KEY, compared=RATE_COLUMNS, position="seq"
    )
    return violations.withColumnsRenamed(
        {
            "distinct_values": "distinct_quotes",
            "first_position": "first_seq",
            "last_position": "last_seq",
        }
    )


def load_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged rows by load outcome for each date."""
    return audits.compute_load_audit_counts(
        *read_tables(spark, folder, "staged_quotes", "closing_quotes")
    )


def staging_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the staging and fact tables for dates present in both."""
    return audits.reconcile(
        *read_tables(spark, folder, "staged_quotes", "closing_quotes")
    )


def daily_load_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare expected and loaded currencies per weekday to detect missing or partial loads."""
    return audits.check_completeness(*_read_fact_and_dimension(spark, folder))


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Report quotes with no matching currency version."""
    return audits.find_orphans(*_read_fact_and_dimension(spark, folder))


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps, overlaps and incorrect flags in the SCD2 currency history."""
    return find_history_issues(read_table(spark, folder, "currency_versions"), CURRENCY)


def missing_quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of trading days on which a currency has no quotes."""
    return series.find_gaps(read_table(spark, folder, "closing_quotes"))


def stale_rate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find rates unchanged for five or more consecutive quotes, which suggests a stale feed."""
    return series.find_stale_runs(read_table(spark, folder, "closing_quotes"))


def rate_parity_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find quotes whose implied dollar rate deviates from the daily median by more than 1%."""
    return series.find_parity_mismatches(*_read_fact_and_dimension(spark, folder))


def _read_fact_and_dimension(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "closing_quotes", "currency_versions")


def _as_view(rows: DataFrame, name: str) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
