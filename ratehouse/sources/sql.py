"""DuckDB SQL reference implementations of the raw line queries, used to verify results in tests."""

from ratehouse.schemas import RATE_COLUMNS

RATES = ", ".join(RATE_COLUMNS)


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return rf"regexp_replace({text}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def to_market_time(utc: str) -> str:
    """Return SQL that converts a UTC timestamp to local market time, truncated to seconds."""
    return (
        f"date_trunc('second', timezone('America/Sao_Paulo', timezone('UTC', {utc})))"
    )


def _parse_locale_rate(field: str) -> str:
    digits = f"replace({strip_whitespace(field)}, '.', '')"
    return f"""CASE WHEN regexp_full_match({digits}, '-?[0-9]+(,[0-9]+)?')
                    THEN try_cast(replace({digits}, ',', '.') AS DECIMAL(15, 6)) END"""


TYPED_LINES_SQL = f"""
    SELECT *,
           CASE WHEN field_count <> 8 THEN 'field_count'
                WHEN close_date IS NULL THEN 'close_date'
                WHEN currency_code IS NULL THEN 'currency_code'
                WHEN buy_rate IS NULL AND {strip_whitespace("f[5]")} <> '' THEN 'buy_rate'
                WHEN sell_rate IS NULL AND {strip_whitespace("f[6]")} <> '' THEN 'sell_rate'
                WHEN buy_parity IS NULL AND {strip_whitespace("f[7]")} <> '' THEN 'buy_parity'
                WHEN sell_parity IS NULL AND {strip_whitespace("f[8]")} <> '' THEN 'sell_parity'
           END AS reason
    FROM (
        SELECT fetch_id, line_no, line, f, len(f)::INT AS field_count,
               CASE WHEN regexp_full_match(day, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                    THEN try_strptime(day, '%d/%m/%Y')::DATE
                    WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN try_cast(day AS DATE) END AS close_date,
               CASE WHEN regexp_full_match(code, '[0-9]{{1,18}}')
                    THEN try_cast(code AS BIGINT) END AS currency_code,
               nullif(f[3], '') AS currency_type,
               nullif(f[4], '') AS symbol,
               {_parse_locale_rate("f[5]")} AS buy_rate,
               {_parse_locale_rate("f[6]")} AS sell_rate,
               {_parse_locale_rate("f[7]")} AS buy_parity,
               {_parse_locale_rate("f[8]")} AS sell_parity
        FROM (
            SELECT *, string_split(line, ';') AS f,
                   {strip_whitespace("f[1]")} AS day, {strip_whitespace("f[2]")} AS code
            FROM quote_lines
            WHERE {strip_whitespace("line")} <> ''
        )
    )
"""

PARSE_QUOTE_LINES_SQL = f"""
    SELECT fetch_id, line_no, close_date, currency_code, currency_type, symbol, {RATES}
    FROM ({TYPED_LINES_SQL})
    WHERE reason IS NULL
"""

QUARANTINE_BAD_LINES_SQL = f"""
    SELECT fetch_id, line_no, line, field_count, reason
    FROM ({TYPED_LINES_SQL})
    WHERE reason IS NOT NULL
"""

FILE_VERDICTS_SQL = f"""
    SELECT fetch_id, run_date,
           count(*) FILTER (reason IS NULL AND close_date = run_date) AS on_date_lines,
           count(*) FILTER (reason IS NULL AND close_date <> run_date) AS off_date_lines,
           count(reason) AS bad_lines,
           CASE WHEN http_status = 404 THEN 'missing'
                WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN count(line) = 0 THEN 'empty'
                WHEN bad_lines > 0 THEN 'rejected'
                WHEN on_date_lines = 0 THEN 'stale'
                ELSE 'accepted' END AS verdict
    FROM file_fetches LEFT JOIN ({TYPED_LINES_SQL}) USING (fetch_id)
    GROUP BY fetch_id, run_date, http_status
"""

PUBLISHER_RELIABILITY_SQL = f"""
    WITH judged AS (
        SELECT *, count(*) FILTER (verdict = 'accepted') OVER day AS accepted,
               min({to_market_time("fetched_at")}::DATE - run_date)
                   FILTER (verdict = 'accepted') OVER day AS delay
        FROM ({FILE_VERDICTS_SQL}) JOIN file_fetches USING (fetch_id, run_date)
        WINDOW day AS (PARTITION BY run_date)
    )
    SELECT date_trunc('month', run_date)::DATE AS month_start, count(*) AS requests,
           count(DISTINCT run_date) AS requested_days,
           count(DISTINCT run_date) FILTER (accepted > 0) AS delivered_days,
           count(DISTINCT run_date) FILTER (accepted > 1) AS redelivered_days,
           count(DISTINCT run_date) FILTER (delay > 0) AS late_days,
           count(DISTINCT run_date) FILTER (accepted = 0 AND verdict IN ('failed', 'rejected'))
               AS lost_days,
           max(delay)::INT AS longest_delay_days, sum(bad_lines)::BIGINT AS bad_lines
    FROM judged GROUP BY 1
"""

OFF_DATE_QUOTES_SQL = f"""
    SELECT fetch_id, line_no, run_date, close_date, (close_date - run_date)::INT AS days_off,
           currency_code, {RATES}
    FROM file_fetches JOIN ({PARSE_QUOTE_LINES_SQL}) USING (fetch_id)
    WHERE http_status = 200 AND close_date <> run_date
"""

ACCEPTED_QUOTES_SQL = f"""
    SELECT q.*
    FROM ({PARSE_QUOTE_LINES_SQL}) q JOIN ({FILE_VERDICTS_SQL}) v USING (fetch_id)
    WHERE v.verdict = 'accepted' AND q.close_date = v.run_date
"""

REDELIVERY_DIFF_SQL = f"""
    WITH quotes AS (
        SELECT * FROM ({ACCEPTED_QUOTES_SQL})
        QUALIFY line_no = max(line_no) OVER (PARTITION BY fetch_id, currency_code)
    ), pairs AS (
        SELECT fetch_id, run_date,
               lag(fetch_id) OVER (PARTITION BY run_date ORDER BY fetch_id) AS previous_fetch_id
        FROM (SELECT DISTINCT fetch_id, close_date AS run_date FROM quotes)
        QUALIFY previous_fetch_id IS NOT NULL
    ), codes AS (
        SELECT DISTINCT p.*, q.currency_code
        FROM pairs p JOIN quotes q ON q.fetch_id IN (p.fetch_id, p.previous_fetch_id)
    )
    SELECT c.fetch_id, c.currency_code, c.run_date, c.previous_fetch_id,
           CASE WHEN o.fetch_id IS NULL THEN 'added'
                WHEN n.fetch_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           {", ".join(f"o.{name} AS old_{name}" for name in RATE_COLUMNS)},
           {", ".join(f"n.{name} AS new_{name}" for name in RATE_COLUMNS)}
    FROM codes c
    LEFT JOIN quotes o ON o.fetch_id = c.previous_fetch_id AND o.currency_code = c.currency_code
    LEFT JOIN quotes n ON n.fetch_id = c.fetch_id AND n.currency_code = c.currency_code
    WHERE o.fetch_id IS NULL OR n.fetch_id IS NULL
       OR {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in RATE_COLUMNS)}
"""

DATABASE_APPEND_AND_EXTRACT_SQL = (
    "SELECT * FROM staged_quotes WHERE close_date IS NOT NULL"
)
