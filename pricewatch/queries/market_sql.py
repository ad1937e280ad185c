"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``market``."""

from pricewatch.queries import inputs_sql as sql
from pricewatch.queries.inputs_sql import TRACKED

_PRICED = f"(SELECT * FROM {TRACKED} WHERE date IS NOT NULL AND price > 0)"

_DAILY = f"""(
    SELECT id_product, fornecedor, date, sum(price) AS total, count(*) AS n, {sql.mean("price")} AS price
    FROM {_PRICED} GROUP BY id_product, fornecedor, date)"""

PRICE_HISTORY_INTERVALS = """
WITH ordered AS (
    SELECT *, lag(price) OVER in_time AS previous_price, row_number() OVER in_time AS place,
        count(*) OVER (PARTITION BY fk_product, fk_fornecedor, url) AS total
    FROM listings WHERE price IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY fk_product, fk_fornecedor, url ORDER BY created_at, id_list)
)
SELECT id_list AS first_id_list, fk_product, fk_fornecedor, url, price, previous_price,
    created_at AS valid_from, lead(created_at) OVER runs AS valid_to,
    coalesce(lead(place) OVER runs, total + 1) - place AS observations
FROM ordered WHERE price IS DISTINCT FROM previous_price
WINDOW runs AS (PARTITION BY fk_product, fk_fornecedor, url ORDER BY place)
"""

ROLLING_PRICE_LOW = f"""
SELECT id_product, fornecedor, date, price, count(*) OVER earlier AS prior_days,
    min(price) OVER earlier AS prior_low, max(price) OVER earlier AS prior_high,
    avg(price) OVER earlier AS prior_mean, price / min(price) OVER earlier AS ratio_to_low
FROM {_DAILY}
WINDOW earlier AS (
    PARTITION BY id_product, fornecedor ORDER BY date
    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

COLLECTION_GAPS = f"""
WITH days AS (
    SELECT DISTINCT id_product, fornecedor, date FROM {TRACKED} WHERE date IS NOT NULL AND price IS NOT NULL
), gaps AS (
    SELECT id_product, fornecedor, date + 1 AS gap_start, max(date) OVER () AS end_day,
        coalesce(lead(date) OVER (PARTITION BY id_product, fornecedor ORDER BY date) - 1, end_day) AS gap_end
    FROM days
)
SELECT id_product, fornecedor, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INTEGER) AS missing_days,
    gap_end = end_day AS still_open
FROM gaps WHERE missing_days >= 3
"""

MATCHED_PRICE_INDEX = f"""
WITH daily AS {_DAILY},
store_days AS (
    SELECT *, lag(date) OVER (PARTITION BY fornecedor ORDER BY date) AS previous_day
    FROM (SELECT DISTINCT fornecedor, date FROM daily)
), ratios AS (
    SELECT today.fornecedor, today.date, today.price / earlier.price AS ratio
    FROM daily today JOIN store_days USING (fornecedor, date)
    JOIN daily earlier
        ON earlier.id_product = today.id_product AND earlier.fornecedor = today.fornecedor
        AND earlier.date = previous_day
    WHERE 3 * today.total * earlier.n >= 2 * earlier.total * today.n
        AND 2 * today.total * earlier.n <= 3 * earlier.total * today.n
)
SELECT *, 100 * product(link) OVER (PARTITION BY fornecedor ORDER BY date) AS price_index
FROM (
    SELECT fornecedor, date, count(ratio) AS matched, coalesce(exp(avg(ln(ratio))), 1) AS link
    FROM store_days LEFT JOIN ratios USING (fornecedor, date) GROUP BY fornecedor, date)
"""

STORE_PRICE_GAP = f"""
WITH daily AS {_DAILY}
SELECT id_product, date, magalu.price AS magalu_price, kabum.price AS kabum_price,
    magalu.price / kabum.price AS ratio,
    CASE sign(magalu.total * kabum.n - kabum.total * magalu.n) WHEN -1 THEN 'Magalu' WHEN 1 THEN 'KaBuM!'
        ELSE 'tie' END AS cheaper
FROM daily magalu JOIN daily kabum USING (id_product, date)
WHERE magalu.fornecedor = 'Magalu' AND kabum.fornecedor = 'KaBuM!'
"""

RIVAL_PRICE_AS_OF = f"""
WITH kept AS {_PRICED},
quotes AS (
    SELECT id_product, if(fornecedor = 'Magalu', 'KaBuM!', 'Magalu') AS asked_by, created_at,
        max(id_list) AS rival_id_list, arg_max(price, id_list) AS rival_price
    FROM kept GROUP BY id_product, fornecedor, created_at
), rivals AS (
    SELECT id_list, rival_id_list, rival_price,
        date_diff('second', quotes.created_at, kept.created_at) AS age_seconds
    FROM kept ASOF JOIN quotes
        ON kept.id_product = quotes.id_product AND fornecedor = asked_by AND kept.created_at >= quotes.created_at
)
SELECT id_list, id_product, fornecedor, price, rival_id_list, rival_price, age_seconds,
    CAST(price - rival_price AS DECIMAL(18, 2)) AS difference
FROM kept LEFT JOIN (SELECT * FROM rivals WHERE age_seconds <= 168 * 3600) USING (id_list)
"""

BEST_OFFER_WINS = """
WITH bids AS (
    SELECT fk_product, CAST(created_at AS DATE) AS day, id_seller, name,
        last(price + coalesce(frete_price, 0) ORDER BY created_at, id_list) AS bid
    FROM listings JOIN sellers ON fk_seller = id_seller
    WHERE created_at IS NOT NULL AND price > 0 GROUP BY ALL
), placed AS (
    SELECT *, bid = min(bid) OVER (PARTITION BY fk_product, day) AS wins,
        count(*) OVER (PARTITION BY fk_product, day, bid) AS equal_bids
    FROM bids QUALIFY count(*) OVER (PARTITION BY fk_product, day) > 1
)
SELECT id_seller, name AS seller, count(*) AS contests,
    count(*) FILTER (wins AND equal_bids = 1) AS sole_wins, count(*) FILTER (wins AND equal_bids > 1) AS shared_wins,
    (sole_wins + shared_wins) / contests AS win_rate
FROM placed GROUP BY id_seller, name
"""

SHIPPING_AND_DELIVERY = f"""
SELECT fornecedor, month, count(*) AS listings, count(frete_price) AS quoted,
    avg(CAST(frete_price = 0 AS INTEGER)) AS free_share, {sql.mean("frete_price")} AS mean_shipping,
    count(days) AS with_days, avg(days) AS mean_days
FROM (
    SELECT {sql.canonical_store("name")} AS fornecedor, CAST(date_trunc('month', created_at) AS DATE) AS month,
        frete_price, TRY_CAST(regexp_extract(prazo_entrega, '(?i)([0-9]+)[{sql.SPACE}]*dia', 1) AS DOUBLE) AS days
    FROM listings JOIN fornecedores ON fk_fornecedor = id_fornecedor WHERE created_at IS NOT NULL)
GROUP BY fornecedor, month
"""

BRAND_STORE_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{level}' AS level, {brand} AS brand, {store} AS fornecedor, count(*) AS listings,
    count(DISTINCT id_product) AS products, {sql.mean("price")} AS mean_price,
    min(price) AS min_price, max(price) AS max_price, {sql.mean("avaliacao")} AS mean_rating
FROM {TRACKED} GROUP BY 1, 2, 3
"""
    for level, brand, store in (
        ("brand_store", "brand", "fornecedor"),
        ("brand", "brand", "'*'"),
        ("store", "'*'", "fornecedor"),
        ("all", "'*'", "'*'"),
    )
)

SUSPECT_PRICES = """
WITH medians AS (
    SELECT fk_product, median(CAST(price AS DECIMAL(30, 3))) AS middle
    FROM listings WHERE price > 0 GROUP BY fk_product HAVING count(*) >= 5
)
SELECT id_list, fk_product, price, CAST(middle AS DOUBLE) AS median_price,
    CASE WHEN price <= 0 THEN 'not_positive' WHEN 3 * price < middle THEN 'too_low'
        WHEN price > 3 * middle THEN 'too_high' END AS verdict
FROM listings JOIN medians USING (fk_product) WHERE verdict IS NOT NULL
"""


def _orphan_keys_sql(
    table: str,
    id_column: str,
    join_key: str,
    ref_table: str,
    ref_key: str,
    issue_type: str,
) -> str:
    return f"""SELECT '{table}', {id_column}, '{issue_type}' FROM {table}
        WHERE {join_key} NOT IN (SELECT {ref_key} FROM {ref_table})"""


def _duplicate_keys_sql(table: str, id_column: str, unique_key: str) -> str:
    return f"""SELECT '{table}', {id_column}, 'repeated_key' FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {unique_key} ORDER BY {id_column}) > 1"""


_INTEGRITY_CHECKS = [
    _orphan_keys_sql(
        "listings", "id_list", "fk_product", "products", "id_product", "missing_product"
    ),
    _orphan_keys_sql(
        "listings", "id_list", "fk_seller", "sellers", "id_seller", "missing_seller"
    ),
    _orphan_keys_sql(
        "listings",
        "id_list",
        "fk_fornecedor",
        "fornecedores",
        "id_fornecedor",
        "missing_store",
    ),
    """SELECT 'listings', id_list, 'seller_store_mismatch' FROM listings JOIN sellers ON fk_seller = id_seller
        WHERE listings.fk_fornecedor <> sellers.fk_fornecedor""",
    _orphan_keys_sql(
        "sellers",
        "id_seller",
        "fk_fornecedor",
        "fornecedores",
        "id_fornecedor",
        "missing_store",
    ),
    _orphan_keys_sql(
        "products", "id_product", "id_product", "listings", "fk_product", "unused"
    ),
    _orphan_keys_sql(
        "sellers", "id_seller", "id_seller", "listings", "fk_seller", "unused"
    ),
    _orphan_keys_sql(
        "fornecedores",
        "id_fornecedor",
        "id_fornecedor",
        "listings",
        "fk_fornecedor",
        "unused",
    ),
    _duplicate_keys_sql("products", "id_product", "code"),
    _duplicate_keys_sql("sellers", "id_seller", "name, fk_fornecedor"),
    _duplicate_keys_sql("fornecedores", "id_fornecedor", "code"),
]

WAREHOUSE_INTEGRITY_AUDIT = f"SELECT * FROM ({' UNION ALL '.join(_INTEGRITY_CHECKS)}) AS found(table_name, id, problem)"

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE marks AS (
    SELECT id_product, 'url ' || url AS mark FROM listings JOIN products ON fk_product = id_product WHERE url <> ''
    UNION SELECT id_product, 'code ' || code FROM products
), links AS (
    SELECT DISTINCT one.id_product AS here, other.id_product AS there FROM marks one JOIN marks other USING (mark)
), reached(id_product, member) AS (
    SELECT id_product, id_product FROM products
    UNION SELECT id_product, there FROM reached JOIN links ON member = here
)
SELECT id_product, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id_product
"""

SIMILAR_TITLE_PAIRS = rf"""
WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS size
    FROM (
        SELECT DISTINCT {sql.product_code("produto")} AS code,
            unnest(regexp_extract_all(lower(produto), '[\p{{L}}\p{{N}}]+')) AS word
        FROM (SELECT DISTINCT produto FROM snapshot_rows))
)
SELECT one.code AS code_a, other.code AS code_b, count(*) / (one.size + other.size - count(*)) AS similarity
FROM words one JOIN words other ON one.word = other.word AND one.code < other.code
GROUP BY one.code, other.code, one.size, other.size
HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
"""
