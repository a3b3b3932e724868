"""Test reports and checks on small synthetic tables against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from math import log, sqrt

import pytest

from ratehouse.cli import get_snapshot_queries
from tests.builders import to_multiset, june, make_quote_line
from tests.random_tables import write_snapshot

QUERIES = get_snapshot_queries()
MAY_1 = date(2025, 5, 1)
MAY_30 = june(-1)
MAY_31 = june(0)
JUNE_1 = june(1)
MON, TUE, WED, THU, FRI = map(june, range(2, 7))


def make_version(currency_id, code, currency_type, symbol, start=MAY_1, end=None):
    return currency_id, code, currency_type, symbol, start, end, end is None


def make_sell_rate_rows(code, rates):
    return [(day, code, None, rate) for day, rate in rates.items()]


# Code 1 sells at 2, then 2.5, has no usable rate on Tuesday, and ends at 2.25. Code 2 halves.
COST_TABLES = {
    "closing_quotes": [
        (MAY_30, 1, 1, 2, 4, 4),
        (MON, 1, "7.5", "2.5", 5, 5),
        (TUE, 1, 1, 0, 0, 0),
        (WED, 1, None, "2.25"),
        (MON, 2, 10, 10, 2, 2),
        (TUE, 2, None, 5),
    ],
    "currency_versions": [
        make_version(1, 1, "A", "OLD", MAY_1, MAY_31),
        make_version(2, 1, "B", "NEW", JUNE_1),
        make_version(3, 1, "A", "NEVER", MON, JUNE_1),
        make_version(4, 2, "A", " NEW", MON, MON),
    ],
    "import_invoices": [
        *[(1, 7, 1, MAY_31, TUE, 1, 100)] * 2,
        (2, 7, 1, TUE, None, 2, "0.01"),
        (3, 7, 1, TUE, WED, -1, "-0.03"),
        (4, 8, 2, MON, None, 0, 10),
        (5, 8, 2, MAY_1, None, 1, 10),
    ],
    "staged_quotes": [
        (1, TUE, 1, "A", "X", None, 9),
        (2, TUE, 1, " B", "NEW\t", None, 50),
        (3, MON, 2, "A", "NEW"),
    ],
}
EXPECTED_COST_RESULTS = {
    "import_costs_as_of": (
        "invoice_id rate_date home_cost",
        [
            (1, MAY_30, 200),
            (2, MON, 0.03),
            (3, MON, -0.08),
            (4, MON, 100),
            (5, None, None),
        ],
    ),
    "invoices_in_dollars": (
        "invoice_id currency_type dollar_amount",
        [(1, "A", 25), (2, "B", 0.05), (3, "B", -0.15), (4, "A", 5), (5, None, None)],
    ),
    "realized_exchange_result": ("*", [(1, JUNE_1, 2, 199.92, 249.93, -50.01)]),
    "open_payables_revaluation": (
        "*",
        [
            (MAY_31, 1, 1, 100, 200, 200, 0),
            (june(30), 1, 1, 0.01, 0.03, 0.02, 0.01),
            (june(30), 2, 1, 10, 100, 50, 50),
        ],
    ),
    "product_cost_exchange_effect": ("*", [(7, JUNE_1, 1, -0.05, -0.04, -0.01, -0.05)]),
    "correction_impact_on_imports": (
        "*",
        [
            (2, 2.5, 50, 0.03, 0.5, 0.47),
            (3, 2.5, 50, -0.08, -1.5, -1.42),
            (4, 10, None, 100, None, None),
        ],
    ),
    # The exposures are 0.0225 and 50, and the worst of three daily scenarios is Monday's 25% rise.
    "payables_value_at_risk": (
        "*",
        [(95, 3, 0.005625, 0.005625), (99, 3, 0.005625, 0.005625)],
    ),
    "payables_aging": (
        "*",
        [
            (1, 0, 1, 0, 0.01, 0.03, 0.02),
            (2, 0, 1, 0, 10, 100, 50),
            (2, 30, 1, 1, 10, None, None),
        ],
    ),
    "closing_rates_for_day": (
        "close_date sell_rate currency_type symbol staged_rows",
        [(TUE, 50, "B", "NEW", 2)],
    ),
    "quotes_with_currency_version": (
        "close_date currency_id current_symbol",
        [
            (MAY_30, 1, "NEW"),
            *((day, 2, "NEW") for day in (MON, TUE, WED)),
            (MON, 4, None),
            (TUE, None, None),
        ],
    ),
    "latest_rates_board": (
        "currency_code buy_rate sell_rate age_days symbol",
        [(1, None, 2.25, 0, "NEW"), (2, None, 5, 1, None)],
    ),
    "daily_rate_change": (
        "close_date previous_date rate_change relative_change",
        [
            (MAY_30, None, None, None),
            (MON, MAY_30, 0.5, 0.25),
            (WED, MON, -0.25, -0.1),
            (MON, None, None, None),
            (TUE, MON, -5, -0.5),
        ],
    ),
    "calendar_filled_rates": (
        "calendar_date buy_rate sell_rate age_days",
        [
            *[(MAY_30, 1, 2, 0), (MAY_31, 1, 2, 1), (JUNE_1, 1, 2, 2)],
            *[(MON, 7.5, 2.5, 0), (TUE, 7.5, 2.5, 1), (WED, None, 2.25, 0)],
            *[(MON, 10, 10, 0), (TUE, None, 5, 0), (WED, None, 5, 1)],
        ],
    ),
    "monthly_rate_summary": (
        "*",
        [
            (1, MAY_1, 1, 2, 2, 2, 2, 2, None),
            (1, JUNE_1, 2, 2.5, 2.5, 2.25, 2.25, 2.375, 0.125),
            (2, JUNE_1, 2, 10, 10, 5, 5, 7.5, None),
        ],
    ),
    "rolling_rate_statistics": (
        "*",
        [
            (MAY_30, 1, 1, 2, 2, 2, None),
            (MON, 1, 2, 2.25, 2, 2.5, None),
            (WED, 1, 3, 2.25, 2, 2.5, (log(1.25) - log(0.9)) / sqrt(2)),
            (MON, 2, 1, 10, 10, 10, None),
            (TUE, 2, 2, 7.5, 5, 10, None),
        ],
    ),
    "spread_rollup": (
        "grain currency_type close_month quote_count crossed_count mean_spread max_spread",
        [
            ("month", "A", 5, 1, 0, 2 / 3, 2 / 3),
            ("month", "A", 6, 1, 0, 0, 0),
            ("month", "B", 6, 1, 1, -1, -1),
            *((grain, "A", None, 2, 0, 1 / 3, 2 / 3) for grain in ("year", "type")),
            *((grain, "B", None, 1, 1, -1, -1) for grain in ("year", "type")),
            ("all", None, None, 3, 1, -1 / 9, 2 / 3),
        ],
    ),
    "cross_rates": (
        "*",
        [
            (MAY_30, 1, 1, 1),
            (MON, 1, 1, 1),
            (MON, 2, 2, 1),
            (MON, 1, 2, 10),
            (MON, 2, 1, 0.1),
        ],
    ),
    "currency_lineage": ("*", [(1, 1, 2), (2, 1, 2)]),
}

# Code 1 is renamed on Thursday, code 2 starts late and ends early, and code 3 has no version.
LOAD_TABLES = {
    "currency_versions": [
        make_version(1, 1, "A", "X"),
        make_version(2, 2, "A", "Y", TUE, WED),
        make_version(5, 4, None, "Z", FRI),
    ],
    "closing_quotes": [
        *make_sell_rate_rows(1, {MON: 1, TUE: 1, THU: 1}),
        *make_sell_rate_rows(2, {MON: 1, THU: 1}),
        (MON, 3),
    ],
    "staged_quotes": [
        (1, THU, 1, "A", "X", None, 1),
        (2, THU, 1, "A", "x", None, 1),
        (3, THU, 1, "A ", "\xa0X", 3, 2),
        (4, THU, 3, None, " "),
        (5, THU, None),
        (6, None, 1),
    ],
}
EXPECTED_LOAD_RESULTS = {
    "load_audit_counts": ("*", [(THU, 5, 1, 4, 3, 1, 1), (None, 1, 1, 0, 0, 0, 0)]),
    "staging_fact_reconciliation": (
        "*",
        [
            (THU, 1, "different", 2, 2, 1),
            (THU, 2, "only_fact", None, None, 1),
            (THU, 3, "only_staged", None, None, None),
        ],
    ),
    "daily_load_completeness": (
        "*",
        [(MON, 1, 3, 0, 2), (TUE, 2, 1, 1, 0), (WED, 2, 0, 2, 0), (THU, 1, 2, 0, 1)],
    ),
    "fact_orphans": (
        "currency_code reason orphan_rows first_date",
        [
            (2, "before_first_version", 1, MON),
            (2, "uncovered_day", 1, THU),
            (3, "unknown_code", 1, MON),
        ],
    ),
    "missing_quote_gaps": ("*", [(2, TUE, TUE, 1)]),
    "currency_candidates": (
        "*",
        [(THU, 1, "A", "X", 1, 2), (THU, 1, "A", "x", 2, 1), (THU, 3, None, "", 4, 1)],
    ),
    "currency_change_preview": (
        "currency_code action old_symbol new_symbol",
        [(1, "changed", "X", "x"), (3, "new", None, ""), (4, "absent", "Z", None)],
    ),
    "dimension_change_feed": (
        "currency_id symbol valid_to change",
        [(1, "X", WED, "closed"), (6, "x", None, "opened"), (7, "", None, "opened")],
    ),
    "scd2_history_repair": (
        "currency_id valid_from valid_to is_current action",
        [
            (1, MAY_1, None, True, "kept"),
            (2, MON, None, True, "mended"),
            (5, FRI, None, True, "kept"),
            (6, MON, None, True, "added"),
        ],
    ),
}

# Monday's file first arrives at 23:30 market time, Tuesday's two days late, Wednesday's never.
FETCH_TABLES = {
    "file_fetches": [
        (1, MON, datetime(2025, 6, 3, 2, 30), 200),
        (2, TUE, datetime(2025, 6, 3, 17), 503),
        (3, MON, datetime(2025, 6, 4, 17), 200),
        (4, WED, datetime(2025, 6, 4, 18), 200),
        (5, TUE, datetime(2025, 6, 5, 17), 200),
    ],
    "quote_lines": [
        *((1, code, make_quote_line(MON, code)) for code in (1, 2, 3)),
        (2, 1, make_quote_line(MON, 9)),
        (3, 1, make_quote_line(MON, 1, "OTHER", "1,000")),
        (3, 2, make_quote_line(MON, 2, rate="")),
        (3, 3, make_quote_line(MON, 4)),
        (4, 1, "a line that is made up to be broken"),
        (4, 2, make_quote_line(MON, 5)),
        (5, 1, make_quote_line(TUE, 1)),
    ],
}

EXAMPLES = {
    **{name: (COST_TABLES, *result) for name, result in EXPECTED_COST_RESULTS.items()},
    **{name: (LOAD_TABLES, *result) for name, result in EXPECTED_LOAD_RESULTS.items()},
}

# Six rates double (only the five lowest codes are listed), one is unchanged and one halves.
_MOVES = [
    make_sell_rate_rows(code, {MON: 2, TUE: rate})
    for code, rate in enumerate([4] * 6 + [2, 1], start=1)
]
EXAMPLES["top_daily_movers"] = (
    {"closing_quotes": [row for rows in _MOVES for row in rows]},
    "direction place currency_code relative_change",
    [*(("up", code, code, 1) for code in range(1, 6)), ("down", 1, 8, -0.5)],
)

# Code 2 varies as the dollar's inverse square, code 3 is constant, and code 4 has 19 return pairs.
_DOLLAR_RATES = {june(day): 2 ** (day % 3) for day in range(21)}
EXAMPLES["dollar_correlation"] = (
    {
        "currency_versions": [make_version(1, 1, "A", "USD")],
        "closing_quotes": [
            *make_sell_rate_rows(1, _DOLLAR_RATES),
            *make_sell_rate_rows(
                2, {day: 16 // rate**2 for day, rate in _DOLLAR_RATES.items()}
            ),
            *make_sell_rate_rows(3, dict.fromkeys(_DOLLAR_RATES, 1)),
            *make_sell_rate_rows(4, _DOLLAR_RATES)[1:],
        ],
    },
    "*",
    [(1, 20, 1, 1), (2, 20, -1, -2), (3, 20, None, 0)],
)

# Five identical weekly quotes form a stale run. Two groups of four split by a null do not.
EXAMPLES["stale_rate_runs"] = (
    {
        "closing_quotes": [
            *((june(7 * week), 1, 0, 0) for week in range(5)),
            *((june(day), 2, None if day == 4 else 1, 1) for day in range(9)),
        ]
    },
    "*",
    [(1, MAY_31, june(28), 5, 0, 0)],
)

# The implied dollar rates are 4.96, 4.99, 5.01 and 5.06: one deviates from the median by over 1%.
EXAMPLES["rate_parity_consistency"] = (
    {
        "currency_versions": [
            make_version(code, code, currency_type, "X")
            for code, currency_type in enumerate("AAAB")
        ],
        "closing_quotes": [
            (MON, code, None, rate, 2, 4)
            for code, rate in enumerate([2.48, 2.495, 2.505, 20.24])
        ],
    },
    "*",
    [(MON, 3, "B", 5.06, 5)],
)

# Code 1 is redenominated to code 2 at 1000:1. On Wednesday only code 1 has a quote.
EXAMPLES["family_rate_series"] = (
    {
        "currency_versions": [
            make_version(1, 1, "A", "X"),
            make_version(2, 2, "A", "X"),
        ],
        "closing_quotes": [
            *make_sell_rate_rows(1, {MON: 1, TUE: 1.1, WED: 1.2}),
            *make_sell_rate_rows(2, {TUE: 1100, THU: 1300}),
        ],
    },
    "close_date currency_code link_factor chained_rate",
    [(MON, 1, 1, 1), (TUE, 2, 0.001, 1.1), (THU, 2, 0.001, 1.3)],
)


def normalize_rows(rows):
    def normalize_value(value):
        return round(float(value), 9) if isinstance(value, (float, Decimal)) else value

    return to_multiset(map(normalize_value, row) for row in rows)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(spark, tmp_path, name):
    tables, columns, expected = EXAMPLES[name]
    result_df = QUERIES[name](spark, write_snapshot(tmp_path, tables))
    assert normalize_rows(
        to_multiset(result_df, *columns.split()).elements()
    ) == normalize_rows(expected)
