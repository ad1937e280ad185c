"""Boundary tests that run queries on small synthetic datasets and compare against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from pricewatch.functions.times import parse_collection_time
from pricewatch.queries import market, reports
from pricewatch.vocabulary import TIME_FORMATS
from tests.support import assert_same_rows, evaluate, write_tables

MAGALU, KABUM = 1, 2
DIMENSIONS = {
    "fornecedores": [(MAGALU, "Magalu", "magalu"), (KABUM, "KaBuM!", "kabum")],
    "sellers": [(1, "Ana", MAGALU), (2, "Bia", MAGALU), (3, "Caio", KABUM)],
    "products": [
        {
            "id_product": product_id,
            "brand": brand,
            "code": f"p_{product_id}",
            "model": "TV",
            "variante": "",
        }
        for product_id, brand in enumerate(
            ["LG", "LG", "Sony", "Sony", "Sony", "Sony"], 1
        )
    ],
}
MAX_MONEY = Decimal("9999999999999999.99")


def make_timestamp(day: int, seconds: int = 0) -> datetime:
    """Return midnight on `day` plus `seconds`, where day 1 is 1 March 2025."""
    return datetime(2025, 2, 28) + timedelta(day, seconds)


def seen(
    created_at: int | datetime | None,
    price,
    product: int = 1,
    store: int = MAGALU,
    **overrides,
) -> dict:
    foreign_keys = {"fk_product": product, "fk_seller": 1, "fk_fornecedor": store}
    return {
        "url": "",
        "price": price,
        "created_at": (
            make_timestamp(created_at) if isinstance(created_at, int) else created_at
        ),
        **foreign_keys,
        **overrides,
    }


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that writes listings with sequential IDs from 1, runs a query and selects the given columns."""

    def run_query(query, columns: str, listings: list[dict] = (), **tables):
        listings_with_ids = [
            {"id_list": listing_id, **row} for listing_id, row in enumerate(listings, 1)
        ]
        return query(
            spark,
            write_tables(tmp_path, listings=listings_with_ids, **DIMENSIONS | tables),
        ).select(*columns.split())

    return run_query


def test_daily_pct_change_forward_fills_prices_and_is_null_after_zero(answer):
    listings = [
        seen(1, 30),
        seen(1, 50),
        seen(2, None),
        seen(5, 50),
        seen(6, 0),
        seen(7, 8),
        seen(None, 99),
    ]
    expected = [(40.0, None), (None, 0.0), (50.0, 25.0), (0.0, -100.0), (8.0, None)]
    assert_same_rows(
        answer(reports.daily_pct_change, "price pct_change", listings), expected
    )


def test_rolling_window_looks_back_exactly_thirty_days(answer):
    result_df = answer(
        market.rolling_price_low,
        "price prior_days prior_low prior_high prior_mean ratio_to_low",
        [seen(1, 10), seen(2, 30), seen(31, 20), seen(32, 50)],
    )
    first_days = [(10.0, 0, None, None, None, None), (30.0, 1, 10.0, 10.0, 10.0, 3.0)]
    assert_same_rows(
        result_df,
        [
            *first_days,
            (20.0, 2, 10.0, 30.0, 20.0, 2.0),
            (50.0, 2, 20.0, 30.0, 25.0, 2.5),
        ],
    )


def test_collection_gap_requires_three_missing_days(answer):
    listings = [
        seen(1, 5),
        seen(4, 5),
        seen(6, None),
        seen(8, 0),
        seen(9, 5, product=2),
        seen(11, 5, product=3),
    ]
    result_df = answer(
        market.collection_gaps,
        "id_product gap_start gap_end missing_days still_open",
        listings,
    )
    expected = [
        (1, date(2025, 3, 5), date(2025, 3, 7), 3, False),
        (1, date(2025, 3, 9), date(2025, 3, 11), 3, True),
    ]
    assert_same_rows(result_df, expected)


def test_price_index_ratio_bounds_are_inclusive(answer):
    prices_by_product = {
        1: (0.30, 0.20),
        2: (0.20, 0.30),
        3: (300, 199.99),
        4: (200, 300.01),
        5: (1000, 1331),
    }
    listings = [
        seen(day, price, product)
        for product, prices in prices_by_product.items()
        for day, price in zip((1, 4), prices)
    ]
    result_df = answer(
        market.matched_price_index,
        "matched link price_index",
        [*listings, seen(5, 1, product=6)],
    )
    assert_same_rows(result_df, [(0, 1.0, 100.0), (3, 1.1, 110.0), (0, 1.0, 110.0)])


def test_store_price_gap_compares_exact_means(answer):
    listings = [seen(1, 0.10), seen(1, 0.20), seen(1, 0.15, store=KABUM), seen(3, 5)]
    listings += [
        seen(2, MAX_MONEY),
        seen(2, MAX_MONEY - Decimal("0.01"), store=KABUM),
        seen(4, 5),
        seen(4, 10, store=KABUM),
    ]
    expected = [(1.0, "tie"), (1.0, "KaBuM!"), (0.5, "Magalu")]
    assert_same_rows(
        answer(market.store_price_gap, "ratio cheaper", listings), expected
    )


def test_max_price_plus_max_shipping_does_not_overflow(answer):
    result_df = answer(
        reports.report_view,
        "total_price",
        [seen(1, MAX_MONEY, frete_price=MAX_MONEY), seen(1, None)],
    )
    assert result_df.dtypes == [("total_price", "decimal(19,2)")]
    assert_same_rows(result_df, [(2 * MAX_MONEY,), (Decimal(0),)])


def test_as_of_join_matches_rival_prices_aged_0_to_168_hours_inclusive(answer):
    listings = [
        seen(1, 10, store=KABUM),
        seen(1, 11, store=KABUM),
        seen(1, 12),
        seen(8, 13),
        seen(make_timestamp(8, 1), 14),
    ]
    result_df = answer(
        market.rival_price_as_of,
        "id_list rival_id_list age_seconds difference",
        listings,
    )
    assert_same_rows(
        result_df,
        [
            (1, 3, 0, -2),
            (2, 3, 0, -1),
            (3, 2, 0, 1),
            (4, 2, 604_800, 2),
            (5, None, None, None),
        ],
    )


def test_best_offer_wins_uses_latest_total_price_per_seller(answer):
    first_day = [
        seen(1, 1),
        seen(make_timestamp(1, 60), 8, frete_price=2),
        seen(1, 10, fk_seller=2),
        seen(1, 11, fk_seller=3),
    ]
    later_days = [
        seen(2, 5),
        seen(2, 6, fk_seller=2),
        seen(3, 5),
        seen(3, 1, fk_seller=99),
    ]
    result_df = answer(
        market.best_offer_wins,
        "seller contests sole_wins shared_wins win_rate",
        first_day + later_days,
    )
    assert_same_rows(
        result_df,
        [("Ana", 2, 1, 1, 1.0), ("Bia", 2, 0, 1, 0.5), ("Caio", 1, 0, 0, 0.0)],
    )


def test_exactly_three_times_the_median_is_not_an_outlier(answer):
    listings = [seen(1, price) for price in (0, 9.99, 10, 29, 31, 90, 90.01)]
    listings += [seen(1, price, product=2) for price in (0, 1, 1, 1, 100)]
    expected = [(1, 30.0, "not_positive"), (2, 30.0, "too_low"), (7, 30.0, "too_high")]
    assert_same_rows(
        answer(market.suspect_prices, "id_list median_price verdict", listings),
        expected,
    )


def test_reverted_price_opens_new_interval(answer):
    result_df = answer(
        market.price_history_intervals,
        "first_id_list price previous_price valid_from valid_to observations",
        [seen(1, 10), seen(2, None), seen(9, 10), seen(10, 8), seen(10, 10)],
    )
    expected = [
        (1, 10, None, make_timestamp(1), make_timestamp(10), 2),
        (4, 8, 10, make_timestamp(10), make_timestamp(10), 1),
        (5, 10, 8, make_timestamp(10), None, 1),
    ]
    assert_same_rows(result_df, expected)


def test_rankings_use_latest_day_and_break_ties_by_id(answer):
    listings = [
        seen(1, 1, 1, avaliacao=5),
        seen(2, None, 1),
        seen(2, 7, 6, avaliacao=4),
        seen(1, 7, 2, avaliacao=4),
    ]
    listings += [
        seen(3, 6, 3, avaliacao=9),
        seen(3, 8, 3, KABUM, avaliacao=4.5),
        seen(None, 1, 4),
    ]
    cheapest_df = answer(
        reports.cheapest_products, "position id_product price", listings
    )
    assert_same_rows(cheapest_df, [(1, 2, 7.0), (2, 3, 7.0), (3, 6, 7.0), (4, 1, None)])
    best_rated_df = answer(
        reports.best_rated_products, "position id_product avaliacao", listings
    )
    assert_same_rows(best_rated_df, [(1, 3, 4.5), (2, 2, 4.0), (3, 6, 4.0)])


def test_subtotals_aggregate_listings_not_group_means(answer):
    listings = [
        seen(1, 10),
        seen(None, 20, 2),
        seen(1, 60, 1, KABUM),
        seen(1, None, 3, KABUM),
    ]
    result_df = answer(
        market.brand_store_summary,
        "brand fornecedor listings products mean_price",
        listings,
    )
    brand_store_rows = [
        ("LG", "Magalu", 2, 2, 15.0),
        ("LG", "KaBuM!", 1, 1, 60.0),
        ("Sony", "KaBuM!", 1, 1, None),
    ]
    brand_subtotals = [("LG", "*", 3, 2, 30.0), ("Sony", "*", 1, 1, None)]
    store_subtotals = [("*", "Magalu", 2, 2, 15.0), ("*", "KaBuM!", 2, 2, 60.0)]
    assert_same_rows(
        result_df,
        [*brand_store_rows, *brand_subtotals, *store_subtotals, ("*", "*", 4, 3, 30.0)],
    )


def test_shipping_counts_quotes_and_uses_upper_bound_of_delivery_estimate(answer):
    shipping_terms = [(0, "3 a 6 dias"), (30, "2 DIAS úteis"), (None, "amanhã")]
    listings = [
        seen(31, 1, frete_price=cost, prazo_entrega=estimate)
        for cost, estimate in shipping_terms
    ] + [seen(32, 1)]
    columns = "month listings quoted free_share mean_shipping with_days mean_days"
    expected = [
        (date(2025, 3, 1), 3, 2, 0.5, 15.0, 2, 4.0),
        (date(2025, 4, 1), 1, 0, None, None, 0, None),
    ]
    assert_same_rows(answer(market.shipping_and_delivery, columns, listings), expected)


def test_integrity_audit_reports_every_violation_per_row(answer):
    result_df = answer(
        market.warehouse_integrity_audit,
        "table_name id problem",
        [
            seen(1, 1),
            seen(1, 1, product=9, store=9),
            seen(1, 1, store=KABUM, fk_seller=9),
        ],
        sellers=[(1, "Ana", MAGALU), (2, "Ana", MAGALU), (3, "ana", 9)],
        products=DIMENSIONS["products"][:1],
    )
    listing_violations = [
        (2, "missing_product"),
        (2, "missing_store"),
        (2, "seller_store_mismatch"),
        (3, "missing_seller"),
    ]
    seller_violations = [
        (2, "repeated_key"),
        (2, "unused"),
        (3, "missing_store"),
        (3, "unused"),
    ]
    assert_same_rows(
        result_df,
        [("listings", *row) for row in listing_violations]
        + [("sellers", *row) for row in seller_violations],
    )


def test_parse_collection_time_requires_valid_timestamp_in_exact_format(spark):
    valid_cases = {
        "2025-03-09T02:30:00": make_timestamp(9, 9000),
        "2025-03-02": make_timestamp(2),
        "03/03/2025 00:01": make_timestamp(3, 60),
    }
    invalid_cases = [
        "2025-03-09t02:30:00",
        "2025-3-2",
        "2025-02-30",
        "+12025-03-02",
        "0000-03-02",
        "2025-03-02 ",
        "3/3/25 0:01",
    ]
    parsed = evaluate(
        spark,
        lambda text: parse_collection_time(text, TIME_FORMATS),
        [*valid_cases, *invalid_cases],
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]
