"""DuckDB SQL equivalents of the ``collection`` queries that do not parse HTML."""

from pricewatch.queries import inputs_sql as sql

_CELLS = " UNION ALL ".join(
    f"SELECT {sql.cleaned('produto')} AS produto, {sql.cleaned(link_col)} AS url, '{link_col}' AS fonte_coluna "
    "FROM watchlist"
    for link_col in ("link_magalu", "link_kabum", "url_outra_loja")
)

UNPIVOT_LINKS = f"SELECT * FROM ({_CELLS}) WHERE starts_with(url, 'http')"

LINK_FETCH_STATUS = f"""
SELECT url, watch_entries, count(fetch_id) AS fetches, count(fetch_id) - count(html) AS failed,
    max(fetched_at) FILTER (html IS NOT NULL) AS last_success_at,
    CASE WHEN count(fetch_id) = 0 THEN 'never'
        WHEN last(html IS NULL ORDER BY fetched_at, fetch_id) THEN 'failing' ELSE 'ok' END AS state
FROM (SELECT url, count(*) AS watch_entries FROM ({UNPIVOT_LINKS}) GROUP BY url)
LEFT JOIN page_fetches USING (url)
GROUP BY url, watch_entries
"""

SCAN_PAGES = f"""
SELECT produto, url, fonte_coluna, fetch_id, fetched_at, CAST(length(html) AS INTEGER) AS page_length
FROM ({UNPIVOT_LINKS}) LEFT JOIN page_fetches USING (url)
"""

HOST_FETCH_HEALTH = f"""
SELECT host, CAST(fetched_at AS DATE) AS date,
    CASE WHEN regexp_matches(host, 'magalu|magazineluiza') THEN 'magalu'
        WHEN contains(host, 'kabum') THEN 'kabum' ELSE '' END AS site,
    count(*) AS fetches, count(*) - count(html) AS failed, count(DISTINCT url) AS urls,
    avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (
    SELECT *, {sql.host("url")} AS host,
        CASE WHEN html IS NOT NULL AND NOT isnan(duracao_s) THEN duracao_s END AS seconds
    FROM page_fetches)
GROUP BY 1, 2, 3
"""
