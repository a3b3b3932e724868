from decimal import Decimal

import pytest

from ratehouse import schemas
from ratehouse.reports.pricing import PricingPolicy, update_price_list, update_prices
from ratehouse.reports.queries import price_list_update, resale_price_update
from ratehouse.sources.snapshot import read_table
from tests.builders import to_multiset, make_df, june, make_sell_rates_df

RISING, FALLING, STEADY, SPIKED, UNQUOTED = range(1, 6)


@pytest.fixture
def prices(spark):
    rates_by_code = {
        RISING: [5, 5, 5, 5, 5.5],
        FALLING: [2, 2, 2, 1.6, None],
        STEADY: [1, 1, 1, 1, 1.005],
        SPIKED: [1, 1, 1, 1, 100],
    }
    fact_df = make_sell_rates_df(
        spark,
        [
            (june(day), code, r)
            for code in rates_by_code
            for day, r in enumerate(rates_by_code[code], 2)
        ],
    )
    purchases = [(code, code, 10, 100) for code in range(1, 6)]
    purchases += [(6, RISING, 10, 100), (6, FALLING, 10, 250), (6, UNQUOTED, 99, 1)]
    purchases += [(7, RISING, 10, 100), (7, RISING, -10, -100), (None, RISING, 1, 1)]
    rows = [
        (invoice_id, product_id, code, june(2), None, quantity, amount)
        for invoice_id, (product_id, code, quantity, amount) in enumerate(purchases)
    ]
    invoices_df = make_df(spark, schemas.INVOICES, rows + rows[5:6])

    def compute_price_updates(**options):
        updates_df = update_prices(invoices_df, fact_df, **options)
        update_rows = to_multiset(
            updates_df, "product_id", "old_price", "new_price", "action"
        )
        return {product_id: tuple(outcome) for product_id, *outcome in update_rows}

    return compute_price_updates


def test_price_changes_depend_only_on_exchange_rates(prices):
    assert prices() == {
        RISING: (65, Decimal("71.50"), "raise"),
        FALLING: (26, Decimal("20.80"), "lower"),
        STEADY: (13, 13, "keep"),
        SPIKED: (13, 13, "keep"),
        UNQUOTED: (None, None, "unpriced"),
        6: (65, Decimal("61.75"), "lower"),
        7: (None, None, "unpriced"),
    }


def test_price_list_and_policy_override_defaults(spark, prices):
    price_list_df = make_df(
        spark, "product_id long, price decimal(10,2)", [(RISING, 200), (UNQUOTED, 9)]
    )
    actual = prices(
        price_list=price_list_df, policy=PricingPolicy(markup=0, pass_through=0.5)
    )
    assert actual[RISING] == (200, 210, "raise")
    assert actual[FALLING] == (20, 18, "lower")
    assert actual[UNQUOTED] == (9, 9, "unpriced")


def test_every_product_gets_one_row(spark, any_snapshot):
    products_df = read_table(spark, any_snapshot, "import_invoices").select(
        "product_id"
    )
    updates_df = resale_price_update(spark, any_snapshot)
    assert to_multiset(row[:1] for row in updates_df.collect()) == to_multiset(
        products_df.dropna().distinct()
    )


def test_list_price_reflects_rate_changes_since_pricing_date(spark):
    fact_df = make_sell_rates_df(
        spark, [(june(2), 1, 4), (june(3), 1, 5), (june(9), 1, 6), (june(2), 2, 1)]
    )
    purchases = [(product_id, 1, 100) for product_id in range(1, 7)] + [
        (3, 2, 400),
        (3, 1, -100),
    ]
    invoice_rows = [
        (n, *row[:2], None, None, 1, row[2]) for n, row in enumerate(purchases)
    ]
    price_list_rows = [
        (1, 10, june(2)),
        (2, 10, june(7)),
        (3, 10, june(2)),
        (4, 10, june(20)),
    ]
    price_list_rows += [(5, 10, june(1)), (6, 0, june(2)), (7, 10, june(2))]
    updates_df = update_price_list(
        make_df(spark, schemas.PRICE_LIST, price_list_rows),
        make_df(spark, schemas.INVOICES, invoice_rows),
        fact_df,
    )
    assert sorted(
        to_multiset(updates_df, "product_id", "new_price", "action", "new_priced_on")
    ) == [
        (1, 15, "raise", june(9)),
        (2, 12, "raise", june(9)),
        (3, Decimal("12.50"), "raise", june(9)),
        (4, 10, "keep", june(20)),
        (5, 10, "unpriced", june(1)),
        (6, 0, "unpriced", june(2)),
        (7, 10, "unpriced", june(2)),
    ]


def test_price_list_update_preserves_all_rows(spark, any_snapshot):
    price_list_df = read_table(spark, any_snapshot, "price_list")
    updates_df = price_list_update(spark, any_snapshot)
    assert to_multiset(
        updates_df, "product_id", "old_price", "priced_on"
    ) == to_multiset(price_list_df)
