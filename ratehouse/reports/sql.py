"""DuckDB SQL reference implementations of the reports, used to verify results in tests."""

from ratehouse.plans.sql import (
    FACT_COLUMNS,
    deduplicate_by_key,
    upserted_fact,
    join_dimension_version,
)
from ratehouse.sources.sql import RATES, strip_whitespace

_USABLE = "(FROM closing_quotes WHERE sell_rate > 0)"
_INVOICES = "(SELECT DISTINCT * FROM import_invoices)"
_LATEST_DAY = "(SELECT max(close_date) FROM closing_quotes)"
_NAMED_QUOTES = join_dimension_version("closing_quotes")

_CURRENT_VERSIONS = """(
    FROM currency_versions WHERE is_current
    QUALIFY currency_id = max(currency_id) OVER (PARTITION BY currency_code)
)"""

MOVES = f"""(
    SELECT close_date, currency_code, sell_rate,
           lag(close_date) OVER by_date AS previous_date,
           lag(sell_rate) OVER by_date AS previous_rate,
           sell_rate::DOUBLE / previous_rate::DOUBLE AS ratio
    FROM {_USABLE}
    WINDOW by_date AS (PARTITION BY currency_code ORDER BY close_date)
)"""


def _asof_join_rate(day: str, alias: str, quotes: str = _USABLE) -> str:
    return f"""ASOF LEFT JOIN {quotes} {alias}
               ON {alias}.currency_code = i.currency_code AND {day} >= {alias}.close_date"""


def _cost_expr(alias: str) -> str:
    return f"round(i.amount::DECIMAL(23, 2) * {alias}.sell_rate, 2)::DECIMAL(38, 2)"


CLOSING_RATES_FOR_DAY_SQL = f"""
    SELECT {FACT_COLUMNS},
           {strip_whitespace("currency_type")} AS currency_type, {strip_whitespace("symbol")} AS symbol,
           count(*) OVER (PARTITION BY currency_code) AS staged_rows
    FROM staged_quotes
    WHERE close_date = (SELECT max(close_date) FROM staged_quotes) AND currency_code IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY currency_code)
"""

QUOTES_WITH_CURRENCY_VERSION_SQL = f"""
    SELECT close_date, currency_code, {RATES},
           q.currency_id, q.currency_type, q.symbol, c.symbol AS current_symbol
    FROM {_NAMED_QUOTES} q LEFT JOIN {_CURRENT_VERSIONS} c USING (currency_code)
"""

LATEST_RATES_BOARD_SQL = f"""
    SELECT currency_code, close_date, {RATES}, ({_LATEST_DAY} - close_date)::INT AS age_days,
           currency_type, symbol
    FROM {_USABLE} LEFT JOIN {_CURRENT_VERSIONS} USING (currency_code)
    QUALIFY close_date = max(close_date) OVER (PARTITION BY currency_code)
"""

CALENDAR_FILLED_RATES_SQL = f"""
    WITH days AS (
        SELECT currency_code,
               unnest(generate_series(min(close_date), {_LATEST_DAY}, INTERVAL 1 DAY))::DATE
                   AS calendar_date
        FROM {_USABLE} GROUP BY currency_code
    )
    SELECT i.currency_code, calendar_date, q.close_date AS rate_date, q.buy_rate, q.sell_rate,
           (calendar_date - q.close_date)::INT AS age_days
    FROM days i {_asof_join_rate("calendar_date", "q")}
"""

SPREAD_ROLLUP_SQL = f"""
    SELECT CASE grouping(currency_type, close_year, close_month)
                WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'type' ELSE 'all' END AS grain,
           currency_type, close_year, close_month, count(*) AS quote_count,
           count(*) FILTER (spread < 0) AS crossed_count,
           avg(spread) AS mean_spread, max(spread) AS max_spread
    FROM (
        SELECT currency_type, year(close_date)::INT AS close_year,
               month(close_date)::INT AS close_month,
               (sell_rate - buy_rate)::DOUBLE / ((sell_rate + buy_rate)::DOUBLE / 2) AS spread
        FROM {_NAMED_QUOTES} WHERE buy_rate > 0 AND sell_rate > 0
    )
    GROUP BY ROLLUP (currency_type, close_year, close_month)
    HAVING count(*) > 0
"""

CROSS_RATES_SQL = f"""
    WITH targets AS (
        SELECT currency_code FROM {_INVOICES} WHERE currency_code IS NOT NULL
        GROUP BY currency_code ORDER BY count(*) DESC, currency_code LIMIT 3
    ), valued AS (
        SELECT close_date, currency_code,
               if(currency_type = 'A', 1 / sell_parity::DOUBLE, sell_parity::DOUBLE) AS dollars
        FROM {_NAMED_QUOTES} WHERE sell_parity > 0 AND currency_type IN ('A', 'B')
    )
    SELECT close_date, q.currency_code, t.currency_code AS target_code,
           q.dollars / t.dollars AS cross_rate
    FROM valued q JOIN valued t USING (close_date)
    WHERE t.currency_code IN (FROM targets)
"""

DAILY_RATE_CHANGE_SQL = f"""
    SELECT * EXCLUDE (ratio), (sell_rate - previous_rate)::DECIMAL(15, 6) AS rate_change,
           rate_change::DOUBLE / previous_rate::DOUBLE AS relative_change
    FROM {MOVES}
"""

MONTHLY_RATE_SUMMARY_SQL = f"""
    WITH months AS (
        SELECT currency_code, date_trunc('month', close_date)::DATE AS month_start,
               count(*) AS quote_count, arg_min(sell_rate, close_date) AS open_rate,
               max(sell_rate) AS high_rate, min(sell_rate) AS low_rate,
               arg_max(sell_rate, close_date) AS close_rate, avg(sell_rate) AS mean_rate
        FROM {_USABLE} GROUP BY 1, 2
    )
    SELECT m.*, m.close_rate::DOUBLE / b.close_rate::DOUBLE - 1 AS month_change
    FROM months m LEFT JOIN months b
      ON b.currency_code = m.currency_code AND b.month_start + INTERVAL 1 MONTH = m.month_start
"""

ROLLING_RATE_STATISTICS_SQL = f"""
    SELECT close_date, currency_code, count(*) OVER period AS quote_count,
           avg(sell_rate) OVER period AS mean_rate, min(sell_rate) OVER period AS low_rate,
           max(sell_rate) OVER period AS high_rate, stddev_samp(ln(ratio)) OVER period AS volatility
    FROM {MOVES}
    WINDOW period AS (PARTITION BY currency_code ORDER BY close_date
                      RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

TOP_DAILY_MOVERS_SQL = f"""
    SELECT close_date, if(sell_rate > previous_rate, 'up', 'down') AS direction,
           row_number() OVER (PARTITION BY close_date, direction
                              ORDER BY round(abs(ratio - 1), 9) DESC, currency_code)::INT AS place,
           currency_code, sell_rate, previous_rate, ratio - 1 AS relative_change
    FROM {MOVES} WHERE sell_rate <> previous_rate
    QUALIFY place <= 5
"""

DOLLAR_CORRELATION_SQL = f"""
    WITH moves AS (SELECT *, ln(ratio) AS move FROM {MOVES})
    SELECT c.currency_code, count(*) AS pair_count,
           CASE WHEN count(DISTINCT c.move) > 1 AND count(DISTINCT d.move) > 1
                THEN corr(c.move, d.move) END AS correlation,
           CASE WHEN count(DISTINCT d.move) > 1 THEN regr_slope(c.move, d.move) END AS beta
    FROM moves c JOIN moves d USING (close_date, previous_date)
    WHERE d.currency_code = (
        SELECT arg_max(currency_code, currency_id) FROM currency_versions
        WHERE symbol = 'USD' AND is_current AND currency_code IS NOT NULL)
    GROUP BY c.currency_code
    HAVING count(*) >= 20
"""

CURRENCY_LINEAGE_SQL = f"""
    WITH RECURSIVE symbols AS (
        SELECT DISTINCT currency_code, nullif({strip_whitespace("symbol")}, '') AS symbol
        FROM currency_versions WHERE currency_code IS NOT NULL
    ), reachable AS (
        SELECT currency_code, currency_code AS other FROM symbols
        UNION
        SELECT r.currency_code, b.currency_code
        FROM reachable r JOIN symbols a ON a.currency_code = r.other JOIN symbols b USING (symbol)
    )
    SELECT currency_code, min(other) AS family_code, count(DISTINCT other) AS family_size
    FROM reachable GROUP BY currency_code
"""

FAMILY_RATE_SERIES_SQL = f"""
    WITH spans AS (
        SELECT coalesce(family_code, currency_code) AS family_code, currency_code,
               min(close_date) AS first_day, max(close_date) AS last_day,
               arg_min(sell_rate, close_date)::DOUBLE AS first_rate
        FROM {_USABLE} LEFT JOIN ({CURRENCY_LINEAGE_SQL}) USING (currency_code)
        GROUP BY 1, 2
    ), in_force AS (
        SELECT *, lag(currency_code) OVER in_turn AS predecessor,
               coalesce(lead(first_day) OVER in_turn, DATE 'infinity') AS handover
        FROM spans s
        WHERE NOT EXISTS (
            FROM spans o WHERE o.family_code = s.family_code AND o.first_day <= s.first_day
            AND (o.last_day > s.last_day OR o.last_day = s.last_day
                 AND o.first_day = s.first_day AND o.currency_code > s.currency_code))
        WINDOW in_turn AS (PARTITION BY family_code ORDER BY first_day)
    ), linked AS (
        SELECT f.*, product(coalesce(p.sell_rate::DOUBLE / first_rate, 1))
                    OVER (PARTITION BY family_code ORDER BY first_day) AS link_factor
        FROM in_force f
        ASOF LEFT JOIN {
            _USABLE
        } p ON p.currency_code = f.predecessor AND p.close_date <= f.first_day
    )
    SELECT family_code, close_date, currency_code, sell_rate, link_factor,
           sell_rate * link_factor AS chained_rate
    FROM {_USABLE} JOIN linked USING (currency_code) WHERE close_date < handover
"""

IMPORT_COSTS_AS_OF_SQL = f"""
    SELECT i.invoice_id, i.currency_code, i.invoice_date, i.amount,
           q.close_date AS rate_date, q.sell_rate, {_cost_expr("q")} AS home_cost
    FROM {_INVOICES} i {_asof_join_rate("i.invoice_date", "q")}
"""

INVOICES_IN_DOLLARS_SQL = f"""
    SELECT i.invoice_id, q.close_date AS rate_date, q.sell_parity, q.currency_type,
           CASE q.currency_type WHEN 'A' THEN i.amount::DOUBLE / q.sell_parity::DOUBLE
                                WHEN 'B' THEN i.amount::DOUBLE * q.sell_parity::DOUBLE
           END AS dollar_amount
    FROM {_INVOICES} i
    {_asof_join_rate("i.invoice_date", "q", f"(FROM {_NAMED_QUOTES} WHERE sell_parity > 0)")}
"""

REALIZED_EXCHANGE_RESULT_SQL = f"""
    SELECT i.currency_code, date_trunc('month', paid_date)::DATE AS month_start,
           count(*) AS invoice_count, sum({_cost_expr("a")}) AS invoiced_cost,
           sum({_cost_expr("b")}) AS paid_cost, invoiced_cost - paid_cost AS exchange_gain
    FROM {_INVOICES} i {_asof_join_rate("i.invoice_date", "a")} {_asof_join_rate("i.paid_date", "b")}
    WHERE i.amount IS NOT NULL AND a.sell_rate IS NOT NULL AND b.sell_rate IS NOT NULL
    GROUP BY 1, 2
"""

PRODUCT_COST_EXCHANGE_EFFECT_SQL = f"""
    SELECT product_id, month_start, sum(i.quantity)::BIGINT AS quantity,
           sum({_cost_expr("a")}) AS home_cost, sum({_cost_expr("b")}) AS base_cost,
           home_cost - base_cost AS exchange_effect,
           CASE WHEN sum(i.quantity) > 0 THEN home_cost::DOUBLE / sum(i.quantity) END AS unit_cost
    FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM {_INVOICES}) i
    {_asof_join_rate("i.invoice_date", "a")} {_asof_join_rate("i.month_start - 1", "b")}
    WHERE product_id IS NOT NULL AND i.quantity IS NOT NULL AND i.amount IS NOT NULL
      AND a.sell_rate IS NOT NULL AND b.sell_rate IS NOT NULL
    GROUP BY 1, 2
"""

CORRECTION_IMPACT_ON_IMPORTS_SQL = f"""
    SELECT invoice_id, a.sell_rate AS old_rate, b.sell_rate AS new_rate,
           {_cost_expr("a")} AS old_cost, {_cost_expr("b")} AS new_cost, new_cost - old_cost AS cost_change
    FROM {_INVOICES} i
    {_asof_join_rate("i.invoice_date", "a")}
    {_asof_join_rate("i.invoice_date", "b", f"(FROM {upserted_fact(deduplicate_by_key())} WHERE sell_rate > 0)")}
    WHERE old_cost IS DISTINCT FROM new_cost
"""

OPEN_PAYABLES_REVALUATION_SQL = f"""
    WITH open_items AS (
        FROM {_INVOICES}
        JOIN (SELECT DISTINCT last_day(close_date) AS month_end FROM closing_quotes)
          ON invoice_date <= month_end AND coalesce(paid_date, DATE 'infinity') > month_end
    )
    SELECT month_end, i.currency_code, count(*) AS invoice_count, sum(i.amount) AS open_amount,
           sum({_cost_expr("a")}) AS invoiced_cost, sum({_cost_expr("b")}) AS revalued_cost,
           invoiced_cost - revalued_cost AS unrealized_gain
    FROM open_items i {_asof_join_rate("i.invoice_date", "a")} {_asof_join_rate("i.month_end", "b")}
    WHERE i.amount IS NOT NULL AND a.sell_rate IS NOT NULL
    GROUP BY 1, 2
"""

PAYABLES_AGING_SQL = f"""
    SELECT i.currency_code, least((today - invoice_date) // 30 * 30, 90)::INT AS age_from_days,
           count(*) AS invoice_count, count(*) - count({_cost_expr("a")}) AS unpriced_count,
           sum(i.amount) AS open_amount, sum({_cost_expr("a")}) AS invoiced_cost,
           sum({_cost_expr("b")}) FILTER (a.sell_rate IS NOT NULL) AS current_cost
    FROM (SELECT *, {_LATEST_DAY} AS today FROM {_INVOICES}) i
    {_asof_join_rate("i.invoice_date", "a")} {_asof_join_rate("i.today", "b")}
    WHERE invoice_date <= today AND (paid_date IS NULL OR paid_date > today)
    GROUP BY 1, 2
"""

PAYABLES_VALUE_AT_RISK_SQL = f"""
    WITH exposures AS (
        SELECT currency_code, sum(amount)::DOUBLE * any_value(latest_rate)::DOUBLE AS exposure
        FROM {_INVOICES} JOIN (
            SELECT currency_code, arg_max(sell_rate, close_date) AS latest_rate
            FROM {_USABLE} GROUP BY 1
        ) USING (currency_code)
        WHERE invoice_date <= {_LATEST_DAY} AND (paid_date IS NULL OR paid_date > {_LATEST_DAY})
        GROUP BY 1
    ), scenarios AS (
        SELECT coalesce(sum(exposure * (ratio - 1)), 0) AS loss
        FROM {MOVES} LEFT JOIN exposures USING (currency_code)
        WHERE ratio BETWEEN 0.5 AND 2
        GROUP BY close_date
    ), tails AS (
        SELECT *, losses[(confidence * scenario_count + 99) // 100 :] AS tail
        FROM (SELECT unnest([95, 99]) AS confidence, count(*) AS scenario_count,
                     list(loss ORDER BY loss) AS losses FROM scenarios)
    )
    SELECT confidence, scenario_count, tail[1] AS value_at_risk,
           list_avg(tail) AS expected_shortfall
    FROM tails WHERE scenario_count > 0
"""
