"""DuckDB SQL equivalents of the queries in ``reports``."""

from pricewatch.queries import inputs_sql as sql
from pricewatch.queries.inputs_sql import TRACKED

_MEAN_PRICE = f"{sql.mean('price')} AS price"


def store_report_parts(view: str) -> dict[str, str]:
    """Build the SQL for each store report section from a subquery of tracked listings."""
    daily_sql = f"SELECT fornecedor, date, {_MEAN_PRICE} FROM {view} WHERE date IS NOT NULL GROUP BY fornecedor, date"
    rated_sql = (
        f"(SELECT * FROM {view} WHERE price IS NOT NULL AND avaliacao IS NOT NULL)"
    )
    latest_sql = f"(SELECT * FROM {view} QUALIFY date = max(date) OVER (PARTITION BY id_product))"
    frequency_sql = f"SELECT fornecedor, product_code, count(*) AS listings FROM {view} GROUP BY ALL"
    most_listed_sql = f"""
        SELECT fornecedor,
            CAST(row_number() OVER (PARTITION BY fornecedor ORDER BY listings DESC, product_code) AS INTEGER)
                AS position,
            product_code, listings
        FROM ({frequency_sql}) QUALIFY position <= 5"""

    def build_ranking_sql(metric: str, direction: str, condition: str) -> str:
        return f"""
        SELECT CAST(row_number() OVER (ORDER BY {metric} {direction} NULLS LAST, id_product) AS INTEGER)
            AS position, *
        FROM (
            SELECT id_product, brand, model, product_code, {sql.mean(metric)} AS {metric}
            FROM {latest_sql} WHERE {condition} GROUP BY id_product, brand, model, product_code)
        QUALIFY position <= 5"""

    return {
        "daily_price_trend": daily_sql,
        "daily_pct_change": f"""
            SELECT fornecedor, date, price,
                (level / nullif(lag(level) OVER (PARTITION BY fornecedor ORDER BY date), 0) - 1) * 100
                    AS pct_change
            FROM (
                SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY fornecedor ORDER BY date) AS level
                FROM ({daily_sql}))""",
        "store_mean_price": f"""
            SELECT *, CAST(row_number() OVER (ORDER BY price NULLS LAST, fornecedor) AS INTEGER) AS position
            FROM (SELECT fornecedor, {_MEAN_PRICE} FROM {view} GROUP BY fornecedor)""",
        "total_price_share": f"""
            SELECT *, 100 * total_price / nullif(sum(total_price) OVER (), 0) AS share_pct
            FROM (SELECT fornecedor, {sql.mean("total_price")} AS total_price FROM {view} GROUP BY fornecedor)""",
        "price_rating_points": f"SELECT fornecedor, avaliacao, price, count(*) AS listings FROM {rated_sql} GROUP BY ALL",
        "price_rating_fit": f"""
            SELECT count(*) AS points,
                CASE WHEN count(DISTINCT avaliacao) > 1 THEN regr_slope(price, avaliacao) END AS slope,
                CASE WHEN count(DISTINCT avaliacao) > 1 THEN regr_intercept(price, avaliacao) END AS intercept
            FROM {rated_sql}""",
        "product_frequency": frequency_sql,
        "most_listed_per_store": most_listed_sql,
        "frequent_product_trend": f"""
            SELECT fornecedor, ' ' || model AS product_label, date, {_MEAN_PRICE}
            FROM {view} JOIN ({most_listed_sql}) USING (fornecedor, product_code)
            WHERE date IS NOT NULL GROUP BY fornecedor, model, date""",
        "latest_day_rows": f"SELECT id_list, id_product, fornecedor, date, price, avaliacao FROM {latest_sql}",
        "cheapest_products": build_ranking_sql("price", "ASC", "true"),
        "best_rated_products": build_ranking_sql(
            "avaliacao", "DESC", "avaliacao IS NOT NULL"
        ),
    }


def _store_report_summary_sql(view: str) -> str:
    queries = store_report_parts("used")
    day_expr = "CAST(date AS VARCHAR)"
    projections = [
        ("daily_price_trend", f"fornecedor, '', {day_expr}, price"),
        ("store_mean_price", "fornecedor, '', '', price"),
        ("price_rating_fit", "'', 'slope', '', slope"),
        ("price_rating_fit", "'', 'intercept', '', intercept"),
        ("daily_pct_change", f"fornecedor, '', {day_expr}, pct_change"),
        ("total_price_share", "fornecedor, '', '', share_pct"),
        ("frequent_product_trend", f"fornecedor, product_label, {day_expr}, price"),
        ("cheapest_products", "'', CAST(id_product AS VARCHAR), '', price"),
        ("best_rated_products", "'', CAST(id_product AS VARCHAR), '', avaliacao"),
    ]
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}', {columns} FROM ({queries[name]})"
        for name, columns in projections
    )
    return f"""
WITH used AS MATERIALIZED ({view})
SELECT * FROM ({union_sql}) AS digest(report, fornecedor, item, day, value) WHERE EXISTS (SELECT 1 FROM used)
"""


_REPORT_PARTS = store_report_parts(TRACKED)

DENORMALIZE_LISTINGS = sql.joined_listings()
REPORT_VIEW = sql.tracked_view()
STORE_COMPARISON_REPORT = _store_report_summary_sql(REPORT_VIEW)
FILTERED_STORE_REPORT = _store_report_summary_sql(
    f"SELECT * FROM {TRACKED} WHERE regexp_matches(model, '(?i)pro|max')"
)
DAILY_PRICE_TREND = _REPORT_PARTS["daily_price_trend"]
DAILY_PCT_CHANGE = _REPORT_PARTS["daily_pct_change"]
STORE_MEAN_PRICE = _REPORT_PARTS["store_mean_price"]
TOTAL_PRICE_SHARE = _REPORT_PARTS["total_price_share"]
PRICE_RATING_POINTS = _REPORT_PARTS["price_rating_points"]
PRICE_RATING_FIT = _REPORT_PARTS["price_rating_fit"]
PRODUCT_FREQUENCY = _REPORT_PARTS["product_frequency"]
MOST_LISTED_PER_STORE = _REPORT_PARTS["most_listed_per_store"]
FREQUENT_PRODUCT_TREND = _REPORT_PARTS["frequent_product_trend"]
LATEST_DAY_ROWS = _REPORT_PARTS["latest_day_rows"]
CHEAPEST_PRODUCTS = _REPORT_PARTS["cheapest_products"]
BEST_RATED_PRODUCTS = _REPORT_PARTS["best_rated_products"]

_TITLE = sql.trimmed("brand || ' ' || model")
_SLUG = sql.slug("brand || '-' || model || '-' || code", 80)

PRODUCT_LABELS = f"""
SELECT *, count(*) OVER (PARTITION BY slug) > 1 AS slug_shared
FROM (
    SELECT id_product, coalesce(nullif({_TITLE}, ''), 'Produto') AS title,
        coalesce(nullif({_SLUG}, ''), 'produto') AS slug
    FROM (SELECT id_product, code, {sql.trimmed("brand")} AS brand, {sql.trimmed("model")} AS model FROM products))
"""

_CATALOG = f"SELECT id_product, brand, model, product_code, count(DISTINCT date) AS n_dates FROM {TRACKED} GROUP BY ALL"

PRODUCT_CATALOG_COVERAGE = f"""
SELECT *, n_dates >= 2 AS has_timeline,
    row_number() OVER (ORDER BY brand, model, product_code, id_product) AS position
FROM ({_CATALOG})
"""

BEST_COVERED_PRODUCTS = f"""
SELECT *, CAST(row_number() OVER (ORDER BY n_dates DESC, id_product) AS INTEGER) AS position
FROM ({_CATALOG}) WHERE n_dates >= 2 QUALIFY position <= 5
"""

_DAILY_PRICE_SERIES = f"""
SELECT id_product, fornecedor, date, {_MEAN_PRICE}
FROM {TRACKED} WHERE date IS NOT NULL GROUP BY id_product, fornecedor, date
"""

BEST_COVERED_TIMELINES = f"""
SELECT series.*, title, n_dates, position
FROM ({_DAILY_PRICE_SERIES}) series
JOIN ({BEST_COVERED_PRODUCTS}) USING (id_product) JOIN ({PRODUCT_LABELS}) USING (id_product)
"""

PRODUCT_TIMELINE_REPORT = f"""
SELECT series.*, title, slug, id_product IN (SELECT id_product FROM ({BEST_COVERED_PRODUCTS})) AS in_top5
FROM ({_DAILY_PRICE_SERIES}) series JOIN ({_CATALOG}) USING (id_product) JOIN ({PRODUCT_LABELS}) USING (id_product)
WHERE n_dates >= 2
"""

SEARCHED_PRODUCT_TIMELINES = f"""
WITH chosen AS (
    SELECT * FROM ({_CATALOG})
    WHERE regexp_matches(brand, '(?i)asus|lite') OR regexp_matches(model, '(?i)asus|lite')
    ORDER BY brand, model, product_code, id_product LIMIT 10
)
SELECT series.*, slug
FROM ({_DAILY_PRICE_SERIES}) series JOIN chosen USING (id_product) JOIN ({PRODUCT_LABELS}) USING (id_product)
WHERE n_dates >= 2
"""

PRODUCT_CODE_TREND = f"""
SELECT fornecedor, seller, date, {_MEAN_PRICE}
FROM {TRACKED} WHERE product_code = 'p_bcad25a47b701d9ebacd' AND date IS NOT NULL
GROUP BY fornecedor, seller, date
"""

COMPACTED_CODE_TREND = PRODUCT_CODE_TREND
