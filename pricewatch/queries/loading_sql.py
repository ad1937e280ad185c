"""DuckDB SQL equivalents of the ``loading`` queries that take tables as input."""

from pricewatch.queries import inputs_sql as sql
from pricewatch.queries.market_sql import SUSPECT_PRICES
from pricewatch.queries.reports_sql import store_report_parts


def loaded_tables(seller_key: str = "name") -> str:
    """Build a WITH clause defining the four tables after the snapshot load, as CTEs prefixed with 'loaded_'."""
    return f"""
WITH observations AS MATERIALIZED ({sql.KEYED_OBSERVATIONS}),
loaded_fornecedores AS (
    SELECT id_fornecedor, name, code, false AS is_new FROM fornecedores
    UNION ALL
    SELECT (SELECT coalesce(max(id_fornecedor), 0) FROM fornecedores) + row_number() OVER (ORDER BY min(row_id)),
        left(arg_min(fornecedor_name, row_id), 255), store_code, true
    FROM observations WHERE store_code NOT IN (SELECT code FROM fornecedores) GROUP BY store_code
), in_stores AS (
    SELECT *, left(seller_name, 255) AS name, {seller_key} AS seller_key
    FROM observations JOIN (
        SELECT code AS store_code, min(id_fornecedor) AS fk_fornecedor FROM loaded_fornecedores GROUP BY code
    ) USING (store_code)
), loaded_sellers AS (
    SELECT id_seller, name, fk_fornecedor, false AS is_new FROM sellers
    UNION ALL
    SELECT (SELECT coalesce(max(id_seller), 0) FROM sellers) + row_number() OVER (ORDER BY min(row_id)),
        arg_min(name, row_id), fk_fornecedor, true
    FROM in_stores
    ANTI JOIN (SELECT {seller_key} AS seller_key, fk_fornecedor FROM sellers) USING (seller_key, fk_fornecedor)
    GROUP BY seller_key, fk_fornecedor
), new_titles AS (
    SELECT *, {sql.brand("title")} AS brand
    FROM (
        SELECT product_code, min(row_id) AS first_row, arg_min(produto, row_id) AS title
        FROM observations WHERE product_code NOT IN (SELECT code FROM products) GROUP BY product_code)
), loaded_products AS (
    SELECT id_product, brand, code, model, variante, false AS is_new FROM products
    UNION ALL
    SELECT (SELECT coalesce(max(id_product), 0) FROM products) + row_number() OVER (ORDER BY first_row),
        brand, product_code, {sql.model("title", "brand")}, {sql.variant("title")}, true
    FROM new_titles
), appended AS (
    SELECT (SELECT coalesce(max(id_list), 0) FROM listings) + row_number() OVER (ORDER BY row_id) AS id_list,
        url, price, avaliacao_val AS avaliacao, frete_price_val AS frete_price, prazo_entrega,
        created_at_ts AS created_at, fk_product, fk_seller, fk_fornecedor, row_id
    FROM in_stores
    JOIN (SELECT {seller_key} AS seller_key, fk_fornecedor, min(id_seller) AS fk_seller
        FROM loaded_sellers GROUP BY ALL) USING (seller_key, fk_fornecedor)
    JOIN (SELECT code AS product_code, min(id_product) AS fk_product FROM loaded_products GROUP BY code)
        USING (product_code)
), loaded_listings AS (
    SELECT * FROM listings UNION ALL BY NAME SELECT * EXCLUDE (row_id) FROM appended
)
"""


def _union_rankings(prefix: str) -> str:
    report_queries = store_report_parts(f"({sql.tracked_view(prefix)})")
    return f"""
SELECT 'cheapest' AS ranking, position, id_product, brand, model, product_code, price AS value
FROM ({report_queries["cheapest_products"]})
UNION ALL
SELECT 'best_rated', * FROM ({report_queries["best_rated_products"]})
"""


_LOADED_CTES = loaded_tables()

# A hex-encoded collation key starts with the primary (base letter) weights, terminated by the byte 01.
_PRIMARY_COLLATION_KEY = "regexp_extract(icu_sort_key(name, 'en'), '^((?:..)*?)01', 1)"

UPSERT_STORES = f"{_LOADED_CTES} SELECT * FROM loaded_fornecedores"
UPSERT_SELLERS = f"{_LOADED_CTES} SELECT * FROM loaded_sellers"
UPSERT_PRODUCTS = f"{_LOADED_CTES} SELECT * FROM loaded_products"

LOAD_SNAPSHOT_ROWS = f"""{_LOADED_CTES}
SELECT url, price, avaliacao, frete_price, prazo_entrega, created_at, store.code AS store_code,
    store.name AS store_name, seller.name AS seller_name, product.code AS product_code, brand, model, variante
FROM appended, loaded_fornecedores store, loaded_sellers seller, loaded_products product
WHERE appended.fk_fornecedor = id_fornecedor AND fk_seller = id_seller AND fk_product = id_product
"""

BUCKETED_LOAD = f"{_LOADED_CTES} SELECT * EXCLUDE (row_id) FROM appended"

COLLATED_SELLER_LOAD = f"""{loaded_tables(_PRIMARY_COLLATION_KEY)}
SELECT row_id, store_code, product_code, appended.price, id_seller, name AS seller_name, is_new AS seller_is_new
FROM appended JOIN observations USING (row_id) JOIN loaded_sellers ON fk_seller = id_seller
"""

LOAD_AND_RANK = _LOADED_CTES + _union_rankings("loaded_")

LOAD_MISSING_OBSERVATIONS = f"""
WITH firsts AS (
    SELECT row_id, product_code, store_code, url, created_at_ts AS created_at, price
    FROM ({sql.KEYED_OBSERVATIONS})
    QUALIFY row_id = min(row_id) OVER (PARTITION BY product_code, store_code, url, created_at_ts)
), held AS (
    SELECT product.code AS product_code, store.code AS store_code, url, created_at
    FROM listings, products product, fornecedores store
    WHERE fk_product = id_product AND fk_fornecedor = id_fornecedor
)
SELECT * FROM firsts ANTI JOIN held
    ON firsts.product_code = held.product_code AND firsts.store_code = held.store_code
    AND firsts.url = held.url AND firsts.created_at IS NOT DISTINCT FROM held.created_at
"""

RESOLVE_FOREIGN_KEYS = f"""
SELECT row_id, store_id AS fk_fornecedor,
    (SELECT min(id_seller) FROM sellers WHERE name = left(seller_name, 255) AND sellers.fk_fornecedor = store_id)
        AS fk_seller,
    (SELECT min(id_product) FROM products WHERE code = product_code) AS fk_product
FROM (
    SELECT *, (SELECT min(id_fornecedor) FROM fornecedores WHERE code = store_code) AS store_id
    FROM ({sql.KEYED_OBSERVATIONS}))
"""

DATABASE_STAR_JOIN = sql.joined_listings()

DATABASE_RANKINGS = _union_rankings("")

DATABASE_DAILY_SUMMARY = f"""
SELECT id_product, product_code, fornecedor, date, count(*) AS observations, count(price) AS priced,
    count(avaliacao) AS rated, {sql.mean("price")} AS price, min(price) AS min_price, max(price) AS max_price,
    {sql.mean("avaliacao")} AS avaliacao
FROM {sql.TRACKED} WHERE date IS NOT NULL GROUP BY id_product, product_code, fornecedor, date
"""

PURGE_SUSPECT_PRICES = (
    f"SELECT * FROM listings ANTI JOIN ({SUSPECT_PRICES}) USING (id_list)"
)

DEDUPLICATE_LISTINGS = """
SELECT min(id_list) AS id_list, url, price, avaliacao, frete_price, prazo_entrega, created_at,
    fk_product, fk_seller, fk_fornecedor, count(*) AS copies
FROM listings GROUP BY ALL
"""

MERGE_CURRENT_OFFERS = f"""
WITH held AS (
    SELECT url, price AS old_price, created_at AS old_time FROM listings
    WHERE url <> '' AND price IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY created_at DESC, id_list) = 1
), incoming AS (
    SELECT url, price AS new_price, created_at_ts AS new_time FROM ({sql.OBSERVATIONS})
    WHERE url <> '' AND price IS NOT NULL AND created_at_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY created_at_ts DESC, row_id) = 1
)
SELECT url, if(action = 'kept', old_price, new_price) AS price, if(action = 'kept', old_time, new_time) AS seen_at,
    action, CASE WHEN action = 'updated' THEN old_price END AS previous_price
FROM (
    SELECT *, CASE WHEN old_time IS NULL THEN 'inserted' WHEN new_time > old_time THEN 'updated' ELSE 'kept' END
        AS action
    FROM held FULL JOIN incoming USING (url))
"""

COMPACT_LISTINGS = "SELECT *, created_at::DATE AS date FROM listings"

REPAIR_WAREHOUSE = """
WITH store_ids AS (
    SELECT id_fornecedor AS fk_fornecedor, min(id_fornecedor) OVER (PARTITION BY code) AS store FROM fornecedores
), product_ids AS (
    SELECT id_product AS fk_product, min(id_product) OVER (PARTITION BY code) AS product FROM products
), seller_ids AS (
    SELECT id_seller AS fk_seller, min(id_seller) OVER (PARTITION BY name, store) AS seller
    FROM sellers JOIN store_ids USING (fk_fornecedor)
), judged AS (
    SELECT *, CASE WHEN product IS NULL OR seller IS NULL OR store IS NULL THEN 'quarantined'
                   WHEN (product, seller, store) = (fk_product, fk_seller, fk_fornecedor) THEN 'kept'
                   ELSE 'repointed' END AS action
    FROM listings
    LEFT JOIN product_ids USING (fk_product)
    LEFT JOIN seller_ids USING (fk_seller)
    LEFT JOIN store_ids USING (fk_fornecedor))
SELECT id_list, url, price, avaliacao, frete_price, prazo_entrega, created_at,
       if(action = 'repointed', product, fk_product) AS fk_product,
       if(action = 'repointed', seller, fk_seller) AS fk_seller,
       if(action = 'repointed', store, fk_fornecedor) AS fk_fornecedor,
       action
FROM judged"""

DISTINCT_DATABASE_LOAD = f"""
{loaded_tables()}
SELECT CASE WHEN created_at IS NULL OR row_id = min(row_id) OVER (PARTITION BY fk_product, fk_seller, created_at)
        THEN 'inserted' ELSE 'refused' END AS outcome,
    * EXCLUDE (id_list, row_id)
FROM appended
"""
