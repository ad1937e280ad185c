"""DuckDB SQL reference implementations of the ``cleaning`` queries."""

from pricewatch.queries import inputs_sql as sql

CONFORM_SNAPSHOT = sql.OBSERVATIONS

LOAD_SUMMARY = f"""
SELECT source_file, count(*) AS rows_read,
    count(*) FILTER (raw.produto IS NULL) AS no_title,
    count(*) FILTER (raw.produto IS NOT NULL AND fornecedor IS NULL) AS no_store,
    count(kept.row_id) AS kept,
    count(kept.row_id) FILTER (status = 'erro') AS failed_visits,
    count(kept.row_id) FILTER (price IS NULL) AS no_price,
    count(kept.row_id) FILTER (avaliacao_val IS NULL) AS no_rating,
    count(kept.row_id) FILTER (created_at_ts IS NULL) AS no_time
FROM snapshot_rows raw LEFT JOIN ({sql.OBSERVATIONS}) kept ON raw.row_id = kept.row_id
GROUP BY source_file
"""

PARSE_PRICES = f"""
SELECT row_id, {sql.price_from_number("preco_num")} AS from_number,
    {sql.price_from_text("preco")} AS from_text, {sql.price_from_text("frete_valor")} AS shipping
FROM snapshot_rows
"""

EXTRACT_AMOUNTS = r"""
SELECT row_id, coalesce('R$ ' || digits, '') AS amount_text,
    TRY_CAST(replace(replace(digits, '.', ''), ',', '.') AS DECIMAL(18, 2)) AS amount
FROM (SELECT row_id, nullif(regexp_extract(preco, '\d{1,3}(?:\.\d{3})*,\d{2}'), '') AS digits FROM snapshot_rows)
"""

FORMAT_PRICES = f"""
SELECT row_id,
    coalesce('R$ ' || replace(format('{{:,}}', cents // 100), ',', '.') || format(',{{:02d}}', cents % 100), '')
        AS preco
FROM (SELECT row_id, CAST(abs({sql.price_from_number("preco_num")}) * 100 AS BIGINT) AS cents FROM snapshot_rows)
"""

PARSE_RATINGS = f"SELECT row_id, {sql.rating('avaliacao')} AS rating FROM snapshot_rows"

PARSE_COLLECTION_TIMES = f"""
SELECT row_id, {sql.collection_time("data_coleta")} AS created_at_ts FROM snapshot_rows
"""

STORE_CODES = f"""
SELECT fornecedor, {sql.store_code("fornecedor")} AS code, {sql.canonical_store("fornecedor")} AS canonical,
    count(*) AS row_count
FROM snapshot_rows WHERE fornecedor IS NOT NULL GROUP BY fornecedor
"""

PRODUCT_CODES = f"""
SELECT row_id, {sql.cleaned("produto")} AS clean_title, {sql.product_code("produto")} AS product_code
FROM snapshot_rows WHERE produto IS NOT NULL
"""

_TITLES = "(SELECT DISTINCT produto FROM snapshot_rows WHERE produto IS NOT NULL)"

PRODUCT_BRANDS_MODELS = f"""
SELECT produto, brand, {sql.model("produto", "brand")} AS model
FROM (SELECT produto, {sql.brand("produto")} AS brand FROM {_TITLES})
"""

PRODUCT_VARIANTS = (
    f"SELECT produto, {sql.variant('produto')} AS variante FROM {_TITLES}"
)

REPRICE_FROM_TRAIL = r"""
WITH entries AS (
    SELECT row_id, string_split(unnest(trail), ' | ') AS fields, generate_subscripts(trail, 1) AS place
    FROM (SELECT row_id, string_split(preco_debug, '; ') AS trail FROM snapshot_rows)
), usable AS (
    SELECT row_id, place, TRY_CAST(fields[2] AS DECIMAL(18, 2)) AS value, fields[-1] AS why
    FROM entries WHERE len(fields) >= 3 AND regexp_full_match(fields[2], '\d{1,16}(\.\d{1,2})?')
)
SELECT row_id, min(value) AS trail_price, first(why ORDER BY value, place) AS reason,
    min(value) FILTER (why = 'jsonld') AS structured_price, CAST(count(*) AS INTEGER) AS candidates
FROM usable GROUP BY row_id HAVING structured_price > trail_price
"""

REVIEW_GROWTH = f"""
WITH readings AS (
    SELECT kept.*, CAST(avaliacoes_qtd AS BIGINT) AS reviews
    FROM ({sql.OBSERVATIONS}) kept JOIN snapshot_rows USING (row_id)
    WHERE kept.url <> '' AND created_at_ts IS NOT NULL AND avaliacao_val IS NOT NULL
        AND avaliacoes_qtd BETWEEN 0 AND 1e9 AND avaliacoes_qtd = floor(avaliacoes_qtd)
)
SELECT url, min(created_at_ts) AS first_at, max(created_at_ts) AS last_at,
    first(avaliacao_val ORDER BY created_at_ts, row_id) AS first_rating,
    last(avaliacao_val ORDER BY created_at_ts, row_id) AS last_rating,
    first(reviews ORDER BY created_at_ts, row_id) AS first_reviews,
    last(reviews ORDER BY created_at_ts, row_id) AS last_reviews,
    last_reviews - first_reviews AS new_reviews
FROM readings GROUP BY url
"""

DICTIONARY_BRANDS_MODELS = PRODUCT_BRANDS_MODELS
