"""DuckDB reference queries that tests use to verify the data quality checks."""

from ratehouse.plans.sql import HAS_KEY, deduplicate_by_key, join_dimension_version
from ratehouse.schemas import FACT, RATE_COLUMNS
from ratehouse.sources.sql import RATES, strip_whitespace

DIMENSION_ACTIVE_COUNT_SQL = """
    SELECT count(*) AS total_versions,
           count(*) FILTER (is_current) AS active_versions,
           count(*) FILTER (NOT is_current) AS closed_versions,
           count(DISTINCT currency_code) AS currency_codes,
           count(DISTINCT currency_code) FILTER (is_current) AS active_codes
    FROM currency_versions
"""

FACT_ROWS_PER_DAY_SQL = """
    SELECT close_date, count(*) AS row_count,
           (sum(count(*)) OVER (ORDER BY close_date))::BIGINT AS running_total,
           count(*) - lag(count(*)) OVER (ORDER BY close_date) AS row_change
    FROM closing_quotes
    GROUP BY close_date
"""

LOAD_QUALITY_NULLS_ZEROS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           {f"count(*) FILTER ({name} = 0)" if name in RATE_COLUMNS else "NULL"} AS zero_count
    FROM closing_quotes
    """ for name in FACT.names)

FACT_KEY_CHECK_SQL = f"""
    SELECT close_date, currency_code, if({HAS_KEY}, 'duplicate_key', 'null_key') AS violation,
           count(*) AS row_count, count(DISTINCT row({RATES})) AS distinct_quotes,
           min(seq) AS first_seq, max(seq) AS last_seq
    FROM staged_quotes
    GROUP BY close_date, currency_code
    HAVING count(*) > 1 OR NOT ({HAS_KEY})
"""

LOAD_AUDIT_COUNTS_SQL = f"""
    SELECT close_date, count(*) AS staged_rows,
           count(*) FILTER (NOT keyed) AS dropped_rows,
           count(*) FILTER (keyed) AS fact_rows,
           count(DISTINCT (currency_code, {strip_whitespace("currency_type")}, {strip_whitespace("symbol")}))
               FILTER (keyed) AS dimension_rows,
           count(DISTINCT currency_code) FILTER (keyed AND c.close_date IS NULL) AS inserted_keys,
           count(DISTINCT c.currency_code) AS updated_keys
    FROM (SELECT *, {HAS_KEY} AS keyed FROM staged_quotes)
    LEFT JOIN closing_quotes c USING (close_date, currency_code)
    GROUP BY 1
"""

_DIFFERING_RATES = " + ".join(
    f"(s.{name} IS DISTINCT FROM f.{name})::INT" for name in RATE_COLUMNS
)

STAGING_FACT_RECONCILIATION_SQL = f"""
    WITH staged AS (FROM {deduplicate_by_key()})
    SELECT close_date, currency_code,
           CASE WHEN f.close_date IS NULL THEN 'only_staged'
                WHEN s.close_date IS NULL THEN 'only_fact'
                ELSE 'different' END AS status,
           CASE WHEN status = 'different' THEN {_DIFFERING_RATES} END AS differing_rates,
           s.sell_rate AS staged_sell_rate, f.sell_rate AS fact_sell_rate
    FROM staged s FULL JOIN closing_quotes f USING (close_date, currency_code)
    WHERE differing_rates IS DISTINCT FROM 0 AND close_date IN (
        SELECT close_date FROM staged INTERSECT SELECT close_date FROM closing_quotes)
"""

DAILY_LOAD_COMPLETENESS_SQL = """
    WITH days AS (
        SELECT unnest(generate_series(min(close_date), max(close_date), INTERVAL 1 DAY))::DATE
                   AS close_date
        FROM closing_quotes
    ), expected AS (
        SELECT DISTINCT close_date, currency_code
        FROM days JOIN currency_versions
          ON close_date BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
        WHERE currency_code IS NOT NULL
    ), codes AS (
        SELECT close_date, e.currency_code AS expected, q.currency_code AS loaded
        FROM expected e FULL JOIN closing_quotes q USING (close_date, currency_code)
    )
    SELECT close_date, count(expected) AS expected_codes, count(loaded) AS loaded_codes,
           count(expected) FILTER (loaded IS NULL) AS missing_codes,
           count(loaded) FILTER (expected IS NULL) AS unexpected_codes
    FROM days LEFT JOIN codes USING (close_date)
    GROUP BY close_date
    HAVING isodow(close_date) <= 5 OR count(loaded) > 0
"""

FACT_ORPHANS_SQL = f"""
    SELECT currency_code,
           CASE WHEN first_start IS NULL THEN 'unknown_code'
                WHEN close_date < first_start THEN 'before_first_version'
                ELSE 'uncovered_day' END AS reason,
           count(*) AS orphan_rows, min(close_date) AS first_date, max(close_date) AS last_date
    FROM {join_dimension_version("closing_quotes")}
    LEFT JOIN (
        SELECT currency_code, min(valid_from) AS first_start FROM currency_versions GROUP BY 1
    ) USING (currency_code)
    WHERE currency_id IS NULL
    GROUP BY 1, 2
"""

SCD2_INTEGRITY_CHECK_SQL = """
    WITH versions AS (
        SELECT *,
               lead(valid_from) OVER (code ORDER BY valid_from, currency_id) AS next_start,
               count(*) FILTER (is_current) OVER code AS currents
        FROM currency_versions WHERE currency_code IS NOT NULL
        WINDOW code AS (PARTITION BY currency_code)
    )
    SELECT currency_id, 'null_code' AS issue, currency_code
    FROM currency_versions WHERE currency_code IS NULL
    UNION ALL
    SELECT currency_id, 'flag_mismatch', currency_code
    FROM versions WHERE is_current IS NULL OR is_current = (valid_to IS NOT NULL)
    UNION ALL
    SELECT currency_id, 'several_current', currency_code
    FROM versions WHERE is_current AND currents > 1
    UNION ALL
    SELECT currency_id, 'no_current', currency_code
    FROM versions WHERE next_start IS NULL AND currents = 0
    UNION ALL
    SELECT currency_id, 'overlap', currency_code
    FROM versions WHERE coalesce(valid_to, next_start) >= next_start
    UNION ALL
    SELECT currency_id, 'gap', currency_code FROM versions WHERE valid_to < next_start - 1
"""

MISSING_QUOTE_GAPS_SQL = """
    WITH days AS (SELECT DISTINCT close_date AS day FROM closing_quotes),
    steps AS (
        SELECT currency_code, close_date,
               lag(close_date) OVER (PARTITION BY currency_code ORDER BY close_date) AS previous
        FROM closing_quotes
    )
    SELECT currency_code, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
    FROM steps JOIN days ON previous < day AND day < close_date
    GROUP BY currency_code, close_date
"""

STALE_RATE_RUNS_SQL = """
    SELECT currency_code, min(close_date) AS first_date, max(close_date) AS last_date,
           count(*) AS quote_count, buy_rate, sell_rate
    FROM (
        SELECT *, row_number() OVER (PARTITION BY currency_code ORDER BY close_date)
                - row_number() OVER (PARTITION BY currency_code, buy_rate, sell_rate
                                     ORDER BY close_date) AS run
        FROM closing_quotes
    )
    WHERE buy_rate IS NOT NULL AND sell_rate IS NOT NULL
    GROUP BY currency_code, buy_rate, sell_rate, run
    HAVING count(*) >= 5
"""

RATE_PARITY_CONSISTENCY_SQL = f"""
    SELECT *, median(implied_dollar_rate) OVER (PARTITION BY close_date) AS day_median
    FROM (
        SELECT close_date, currency_code, currency_type,
               if(currency_type = 'A', sell_rate::DOUBLE * buy_parity::DOUBLE,
                  sell_rate::DOUBLE / sell_parity::DOUBLE) AS implied_dollar_rate
        FROM {join_dimension_version("closing_quotes")}
        WHERE sell_rate > 0 AND buy_parity > 0 AND sell_parity > 0 AND currency_type IN ('A', 'B')
    )
    QUALIFY abs(implied_dollar_rate - day_median) > 0.01 * day_median
"""
