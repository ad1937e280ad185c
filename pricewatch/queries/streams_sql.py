"""DuckDB SQL for the final results of the ``streams`` queries after all input has been processed."""

from pricewatch.queries import inputs_sql as sql
from pricewatch.queries.reports_sql import CHEAPEST_PRODUCTS

STREAM_FAILURE_EPISODES = f"""
WITH failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) + INTERVAL 30 MINUTES
        AS follows_gap
    FROM (SELECT {sql.host("url")} AS host, fetched_at FROM page_fetches WHERE html IS NULL)
)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures
FROM (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY host ORDER BY fetched_at) AS episode
    FROM failures)
GROUP BY host, episode
"""

STREAM_DISTINCT_OBSERVATIONS = f"""
SELECT row_id, product_code, store_code, url, created_at_ts, price
FROM ({sql.KEYED_OBSERVATIONS})
QUALIFY row_id = min(row_id) OVER (PARTITION BY product_code, store_code, url, created_at_ts)
"""

STREAM_PRICE_DROP_ALERTS = f"""
WITH accepted AS (
    SELECT row_id, url, created_at_ts AS seen_at, price
    FROM ({sql.OBSERVATIONS}) WHERE created_at_ts IS NOT NULL AND price > 0 AND url <> ''
    QUALIFY coalesce(created_at_ts > max(created_at_ts) OVER (
        PARTITION BY url ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT *, 100 * (1 - CAST(price AS DOUBLE) / CAST(previous_price AS DOUBLE)) AS drop_pct
FROM (SELECT *, lag(price) OVER (PARTITION BY url ORDER BY row_id) AS previous_price FROM accepted)
WHERE 10 * price <= 9 * previous_price
"""

STREAM_DAILY_PRICE_TREND = f"""
SELECT fornecedor, date, count(*) AS listings, {sql.mean("price")} AS price
FROM {sql.TRACKED} WHERE date IS NOT NULL GROUP BY fornecedor, date
"""

STREAM_CHEAPEST_PRODUCTS = CHEAPEST_PRODUCTS

STREAM_LANDED_FILES = (
    "SELECT file_name, octet_length(file_bytes) AS size FROM snapshot_files"
)
