"""Test the ML and approximate queries against exact solutions and held-out data."""

import logging
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, to_date, when

from pricewatch.models import (
    forecast,
    matching,
    page_price,
    robust_fit,
    segments,
    seller_levels,
)
from pricewatch.queries import learning, market
from pricewatch.queries.inputs import read_tracked
from pricewatch.queries.inputs_sql import TRACKED, mean
from pricewatch.sources.tables import read_table
from tests.support import assert_same_rows, frame, run_sql, read_stored_rows

RATED_LISTINGS_SCHEMA = "id_product long, fornecedor string, avaliacao decimal(3,2), price decimal(18,2), frete_price decimal(18,2)"


def test_approx_quantiles_rank_error_is_within_one_percent(spark, any_dir):
    sql = f"SELECT fornecedor, brand, list(price) FROM {TRACKED} WHERE price IS NOT NULL GROUP BY 1, 2"
    _, groups = run_sql(any_dir, sql)
    actual = {
        row[:2]: row[2:]
        for row in market.approx_price_quantiles(spark, any_dir).collect()
    }
    assert len(actual) == len(groups)
    for store, brand, prices in groups:
        count, *quantiles = actual[store, brand]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in prices
            assert (
                sum(price < value for price in prices)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(price <= value for price in prices)
                >= (probability - 0.01) * count - 1
            )


def test_approx_assortment_is_within_five_percent(spark, any_dir):
    _, expected = run_sql(
        any_dir,
        f"""SELECT days.fornecedor, days.date, count(*), count(DISTINCT id_product), count(DISTINCT id_seller),
                count(DISTINCT nullif(url, ''))
            FROM (SELECT DISTINCT fornecedor, date FROM {TRACKED}) days JOIN {TRACKED} seen
                ON days.fornecedor = seen.fornecedor AND seen.date BETWEEN days.date - 29 AND days.date
            GROUP BY 1, 2""",
    )
    actual = {
        row[:3]: row[3:] for row in market.approx_assortment(spark, any_dir).collect()
    }
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def huber_loss(x, y, intercept, slope) -> float:
    residual = np.abs(y - intercept - slope * x)
    return np.where(residual <= 1, residual**2 / 2, residual - 0.5).mean()


def assert_minimal_huber_loss(fit, x, y) -> None:
    weights = np.ones(len(x))
    for _ in range(500):
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weights))
        weights = 1 / np.maximum(1, np.abs(y - intercept - slope * x))
    assert fit.points == len(x)
    assert fit.mean_loss == pytest.approx(
        huber_loss(x, y, fit.intercept, fit.slope), abs=1e-10
    )
    assert fit.mean_loss <= huber_loss(x, y, intercept, slope) + 1e-10


def test_robust_fit_minimizes_huber_loss(spark, any_dir):
    _, stores = run_sql(
        any_dir,
        f"""SELECT fornecedor, list([CAST(avaliacao AS DOUBLE), ln(price)]) FROM {TRACKED}
            WHERE price > 0 AND avaliacao IS NOT NULL GROUP BY 1""",
    )
    fits = {
        row.fornecedor: row
        for row in learning.robust_price_rating_fit(spark, any_dir).collect()
    }
    assert len(fits) == len(stores)
    for store, points in stores:
        assert_minimal_huber_loss(fits[store], *np.array(points).T)


def test_robust_fit_handles_constant_rating_or_only_outliers(spark):
    outliers = [
        (0, 0.01),
        (0.01, 1e9),
        (0.01, 5e8),
        (4, 0.02),
        (5, 1e12),
        (5, 0.05),
        (5, 0.01),
    ]
    rows = [(1, "far", *point) for point in outliers] + [
        (1, "flat", 4, 10),
        (1, "flat", 4, 20),
        (1, "none", 4, 0),
    ]
    fits = {
        row.fornecedor: row
        for row in robust_fit.robust_price_rating_fit(
            frame(spark, RATED_LISTINGS_SCHEMA, rows)
        ).collect()
    }
    assert set(fits) == {"far", "flat"} and fits["flat"] == (
        "flat",
        2,
        None,
        None,
        None,
    )
    assert_minimal_huber_loss(
        fits["far"], np.array(outliers)[:, 0], np.log(np.array(outliers)[:, 1])
    )


def assert_exact_levels(levels_df, observations: list[tuple]) -> None:
    products, sellers, y = (np.array(column) for column in zip(*observations))
    product_dummies, seller_dummies = (
        ids[:, None] == np.unique(ids) for ids in (products, sellers)
    )
    penalty = np.hstack(
        [
            np.zeros((seller_dummies.shape[1], product_dummies.shape[1])),
            np.eye(seller_dummies.shape[1]),
        ]
    )
    design_matrix = np.vstack([np.hstack([product_dummies, seller_dummies]), penalty])
    expected = np.exp(
        np.linalg.lstsq(design_matrix, np.pad(y, (0, len(penalty))))[0][
            product_dummies.shape[1] :
        ]
    )
    rows = sorted(levels_df.collect())
    assert [row[:2] for row in rows] == list(
        zip(np.unique(sellers), seller_dummies.sum(axis=0))
    )
    assert [row.price_level for row in rows] == pytest.approx(expected, rel=1e-7)


def test_seller_levels_match_least_squares_solution(spark, any_dir):
    sql = """
        SELECT fk_product, fk_seller, ln(median(CAST(price AS DOUBLE))) FROM listings WHERE price > 0 GROUP BY 1, 2"""
    assert_exact_levels(
        learning.seller_price_levels(spark, any_dir), run_sql(any_dir, sql)[1]
    )


def test_seller_levels_handle_chained_and_isolated_sellers(spark, no_broadcast):
    rows = [
        (n, n + offset, 100 + 50 * offset) for n in range(4) for offset in (0, 1)
    ] + [(99, 99, 7)]
    listings_df = frame(
        spark, "fk_product long, fk_seller long, price decimal(18,2)", rows
    )
    assert_exact_levels(
        seller_levels.seller_price_levels(listings_df),
        [(*ids, np.log(price)) for *ids, price in rows],
    )


def test_segments_are_compact_converged_and_ordered_by_price(spark, data_dir):
    rows = sorted(learning.product_segments(spark, data_dir).collect())
    sql = f"""
        SELECT id_product, {mean("CASE WHEN price > 0 THEN price END")} AS paid, {mean("avaliacao")} AS rated
        FROM {TRACKED} GROUP BY 1 HAVING paid IS NOT NULL AND rated IS NOT NULL"""
    assert_same_rows([row[:3] for row in rows], run_sql(data_dir, sql)[1])

    points = np.array([(np.log(row.mean_price), row.mean_rating) for row in rows])
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row.segment - 1 for row in rows]
    )
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert labels.max() == 5 and (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[np.arange(len(labels)), labels].sum() <= 0.35 * (points**2).sum()
    assert (
        sorted(
            segments.product_segments(
                read_tracked(spark, data_dir).repartition(5)
            ).collect()
        )
        == rows
    )


@pytest.mark.parametrize(
    ("prices", "expected"),
    [([5], [1]), ([5, 5, 5], [1, 1, 1]), ([900, 5, 900], [2, 1, 2])],
)
def test_segment_count_is_limited_by_distinct_points(spark, prices, expected):
    listings_df = frame(
        spark,
        RATED_LISTINGS_SCHEMA,
        [(product_id, "Magalu", 4.1, price) for product_id, price in enumerate(prices)],
    )
    assert [
        row.segment for row in sorted(segments.product_segments(listings_df).collect())
    ] == expected


def test_forecast_outperforms_naive_baseline(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "pricewatch")
    rows = learning.price_forecast(spark, data_dir).collect()
    sql = f"""
        WITH daily AS (
            SELECT id_product, fornecedor, date, {mean("price")} AS actual, date > max(date) OVER () - 7 AS tested
            FROM {TRACKED} WHERE price > 0 AND date IS NOT NULL GROUP BY 1, 2, 3)
        SELECT id_product, fornecedor, date, actual, naive FROM daily JOIN (
            SELECT id_product, fornecedor, arg_max(actual, date) AS naive FROM daily
            WHERE NOT tested GROUP BY 1, 2 HAVING count(*) >= 7) USING (id_product, fornecedor)
        WHERE tested"""
    assert_same_rows([row[:5] for row in rows], run_sql(data_dir, sql)[1])
    actual, naive, predicted = np.log([row[3:] for row in rows]).T
    assert np.abs(predicted - actual).mean() < 0.9 * np.abs(naive - actual).mean()
    assert "held-out values" in caplog.text


def test_forecast_uses_earliest_weeks_of_history(spark):
    def forecast_with_history(early_prices: list[int]) -> float:
        prices = [*early_prices, *[100] * 69, 120, *[120] * 7]
        rows = [
            (1, "Magalu", date(2025, 1, 1) + timedelta(day), price)
            for day, price in enumerate(prices)
        ]
        schema = "id_product long, fornecedor string, date date, price decimal(18,2), frete_price int, avaliacao int"
        return (
            forecast.forecast_last_week(frame(spark, schema, rows))
            .orderBy("date")
            .first()
            .forecast
        )

    # Only history older than ten weeks shows whether a price change on the last day of a week persists.
    assert forecast_with_history([100] * 20 + [120] * 22) == 120
    assert forecast_with_history([100] * 20 + [120] + [100] * 21) == 100


def test_holdout_week_does_not_leak_into_forecast(spark, data_dir):
    listings_df = read_tracked(spark, data_dir)
    is_holdout = col("date") > listings_df.agg(F.max("date")).first()[0] - timedelta(
        days=7
    )
    perturbed_df = listings_df.withColumn(
        "price", when(is_holdout, col("price") * 3).otherwise(col("price"))
    )
    assert_same_rows(
        *(
            forecast.forecast_last_week(df).drop("actual")
            for df in (listings_df, perturbed_df)
        )
    )


def test_holdout_labels_do_not_leak_into_training(spark, data_dir):
    fetches_df, checks_df = (
        read_table(spark, data_dir, name) for name in ("page_fetches", "price_checks")
    )
    max_date = fetches_df.agg(F.max(to_date("fetched_at"))).first()[0]
    holdout_df = fetches_df.filter(to_date("fetched_at") > max_date - timedelta(days=3))
    predictions_df = page_price.train_and_predict_prices(
        fetches_df, checks_df.join(holdout_df, "fetch_id", "left_semi")
    )
    assert predictions_df.filter(col("label").isNotNull()).count() > 100
    assert predictions_df.filter(col("picked_price") != col("lowest_price")).isEmpty()


def test_brand_inference_uses_predictive_tokens_and_abstains_without_them(
    spark, data_dir
):
    def tokenize(model: str) -> set[str]:
        return set(re.findall(r"[^\W\d_]{5,}", model.lower()))

    products = read_stored_rows(data_dir, "products")
    brand_counts_by_token = defaultdict(Counter)
    unlabeled = [
        product for product in products if product["brand"] in ("Desconhecida", "")
    ]
    for product in products:
        for token in tokenize(product["model"]) if product not in unlabeled else ():
            brand_counts_by_token[token][product["brand"]] += 1
    brand_by_token = {
        token: brand
        for token, counts in brand_counts_by_token.items()
        for brand, count in counts.items()
        if counts.total() >= 5 and count >= 0.9 * counts.total()
    }

    rows = learning.infer_missing_brands(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(product["id_product"], product["model"]) for product in unlabeled],
    )
    comparisons = [
        (
            {
                brand_by_token[token]
                for token in tokenize(row.model)
                if token in brand_by_token
            },
            row.suggested_brand,
        )
        for row in rows
    ]
    assert (
        np.mean(
            [
                brands == {suggested}
                for brands, suggested in comparisons
                if len(brands) == 1
            ]
        )
        >= 0.8
    )
    assert (
        np.mean([suggested is None for brands, suggested in comparisons if not brands])
        >= 0.5
    )


def test_titles_match_across_wording_but_not_across_variants(spark):
    expected_groups = [
        [
            "Smartphone Samsung Galaxy S24 XKQPT 256 GB Preto com Estojo",
            "SMARTPHONE Samsung Galaxy S24 XKQPT (Preto, 256GB) com estojo - Oferta",
            "Smartphone Samsung Galaxy S24 XKQPT 256gb Preto Lacrado com Estojo",
            "Lacrado! Smartphone Samsung Galaxy S24 XKQPT Preto 256gb com Estojo",
            "Samsung Galaxy S24 256GB Black 8GB RAM",
        ],
        ["Smartphone Samsung Galaxy S24 XKQPT 512GB Preto com Estojo"],
        ["Smartphone Samsung Galaxy S24 XKQPT 256GB Azul com Estojo"],
        ["Smartphone Samsung Galaxy S24 Ultra XKQPT 256GB Preto com Estojo"],
        ["Fone Sony Onda ABCDE Branco sem Fio Bivolt"],
        ["Fone Sony Onda VWXYZ Branco sem Fio Bivolt"],
        ["Fone Sony Onda Branco sem Fio Bivolt", "Fone Sony Onda White sem Fio"],
        ["Fone LG Onda Branco sem Fio Bivolt"],
        ["Notebook Asus Alfa RTX4060 512GB Preto"],
        ["Notebook Asus Beta RTX4060 512GB Preto"],
        [""],
        ["Capa para Samsung Galaxy S24 256GB Preto"],
        ["!!!"],
    ]
    titles_df = frame(
        spark,
        "row_id long, produto string",
        enumerate(title for group in expected_groups for title in group),
    )
    actual_groups = (
        matching.match_titles(titles_df)
        .groupBy("good_id")
        .agg(collect_set("title"))
        .collect()
    )
    assert sorted(sorted(members) for _, members in actual_groups) == sorted(
        sorted(group) for group in expected_groups
    )


def test_matching_precision_and_recall_on_labeled_pairs(spark, data_dir):
    confusion_matrix = Counter(
        row[1:] for row in learning.checked_title_matches(spark, data_dir).collect()
    )
    assert confusion_matrix.total() == len(read_stored_rows(data_dir, "title_checks"))
    assert confusion_matrix[True, True] >= 0.97 * (
        confusion_matrix[True, True] + confusion_matrix[False, True]
    )
    assert confusion_matrix[True, True] >= 0.85 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )


def test_matching_recall_on_watchlist_pairs(spark, data_dir, caplog):
    caplog.set_level(logging.INFO, "pricewatch")
    rows_by_good_id = defaultdict(list)
    for row in learning.match_same_goods(spark, data_dir).collect():
        rows_by_good_id[row.good_id].append(row)
    for rows in rows_by_good_id.values():
        assert (
            len({row.product_code for row in rows}) > 1
            and len({row.fornecedor for row in rows}) > 1
        )
        assert min(row.ratio_to_cheapest for row in rows) == 1
    pair_count, recall = next(
        record.args for record in caplog.records if "watched link" in record.msg
    )
    assert rows_by_good_id and pair_count >= 5 and recall >= 0.9


@pytest.mark.parametrize(
    "query",
    [
        *(
            learning.learned_page_price,
            learning.price_forecast,
            learning.robust_price_rating_fit,
        ),
        *(
            learning.seller_price_levels,
            learning.product_segments,
            learning.infer_missing_brands,
        ),
        *(
            learning.match_same_goods,
            market.approx_assortment,
            market.approx_price_quantiles,
        ),
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
