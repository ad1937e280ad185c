"""DuckDB expressions and subqueries shared by the SQL queries."""

from pricewatch.vocabulary import BRANDS, COLOURS

# DuckDB's \s and \b are ASCII-only, so Unicode whitespace and word boundaries are defined explicitly.
SPACE = r"\t-\r\x{85}\p{Z}"
BEFORE_WORD = r"(?:^|[^\p{L}\p{N}_])"
AFTER_WORD = r"(?:[^\p{L}\p{N}_]|$)"


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def cleaned(text: str) -> str:
    return f"trim(regexp_replace(coalesce({text}, ''), '[{SPACE}]+', ' ', 'g'), ' ')"


def slug(text: str, max_length: int) -> str:
    sanitised = rf"regexp_replace({text}, '[^\p{{L}}\p{{N}}{SPACE}_-]', '', 'g')"
    return f"left(trim(regexp_replace({sanitised}, '[{SPACE}_-]+', '-', 'g'), '-'), {max_length})"


def store_code(name: str) -> str:
    return slug(f"lower({name})", 100)


def canonical_store(name: str) -> str:
    return f"""CASE WHEN {trimmed(name)} = '' THEN 'Desconhecido'
        WHEN {name} ILIKE '%magalu%' OR {name} ILIKE '%magazineluiza%' THEN 'Magalu'
        WHEN {name} ILIKE '%kabum%' THEN 'KaBuM!' ELSE {trimmed(name)} END"""


def host(url: str) -> str:
    return f"lower(regexp_extract({url}, '://([^/?#]*)', 1))"


def product_code(title: str) -> str:
    return f"'p_' || left(sha1(lower({cleaned(title)})), 20)"


def brand(title: str) -> str:
    cases = [
        f"WHEN regexp_matches({title}, '(?i){BEFORE_WORD}{name}{AFTER_WORD}') THEN '{name}'"
        for name in BRANDS
    ]
    return f"CASE {' '.join(cases)} ELSE 'Desconhecida' END"


def model(title: str, brand_name: str) -> str:
    after_brand = f"regexp_extract({title}, '(?is){BEFORE_WORD}' || {brand_name} || '({AFTER_WORD}.*)', 1)"
    remainder = (
        f"CASE WHEN {brand_name} = 'Desconhecida' THEN {title} ELSE {after_brand} END"
    )
    first_segment = trimmed(f"regexp_extract({remainder}, '^[^-|,(]*')")
    candidate = f"regexp_replace({first_segment}, '[{SPACE}]{{2,}}', ' ', 'g')"
    return f"left(CASE WHEN length({candidate}) < 3 THEN {trimmed(title)} ELSE {candidate} END, 255)"


def variant(title: str) -> str:
    storage = f"regexp_extract({title}, '(?i){BEFORE_WORD}([0-9]{{2,4}}[{SPACE}]?GB){AFTER_WORD}', 1)"
    colour = f"regexp_extract({title}, '(?i){BEFORE_WORD}({'|'.join(COLOURS)}){AFTER_WORD}', 1)"
    capitalised = f"upper(left({colour}, 1)) || lower(substr({colour}, 2))"
    return f"concat_ws(' ', nullif(upper({storage}), ''), nullif({capitalised}, ''))"


def price_from_number(number: str) -> str:
    return f"TRY_CAST(CAST({number} AS VARCHAR) AS DECIMAL(18, 2))"


def price_from_text(text: str) -> str:
    digits = trimmed(
        f"replace(replace(replace(replace({text}, 'R$', ''), '.', ''), ' ', ''), ',', '.')"
    )
    return rf"TRY_CAST(regexp_extract({digits}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DECIMAL(18, 2))"


def rating(text: str) -> str:
    number_pattern = "([0-9]+(?:[.,][0-9]+)?)"
    lower = f"lower({text})"
    out_of_five = f"regexp_extract({lower}, '{number_pattern}[{SPACE}]*(?:de|/)[{SPACE}]*5{AFTER_WORD}', 1)"
    standalone_number = (
        f"regexp_extract({lower}, '{BEFORE_WORD}{number_pattern}{AFTER_WORD}', 1)"
    )
    score = (
        f"replace(coalesce(nullif({out_of_five}, ''), {standalone_number}), ',', '.')"
    )
    return f"""CASE
        WHEN contains({lower}, 'avaliaç') AND NOT contains({lower}, 'de 5') AND NOT contains({lower}, '/5')
            THEN NULL
        WHEN TRY_CAST({score} AS DOUBLE) <= 5 THEN TRY_CAST({score} AS DECIMAL(3, 2)) END"""


def collection_time(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} THEN {parsed} END"
    )


def mean(value: str) -> str:
    """Build a mean from an exact sum and a single division, so that equal means produce identical doubles."""
    return f"CAST(sum({value}) * 100 AS DOUBLE) / (100 * nullif(count({value}), 0))"


OBSERVATIONS = f"""
SELECT row_id, left(coalesce(url, ''), 500) AS url,
    coalesce(nullif({trimmed("fornecedor")}, ''), 'Desconhecido') AS fornecedor_name,
    coalesce(nullif({trimmed("seller")}, ''), fornecedor_name) AS seller_name,
    {trimmed("produto")} AS produto,
    {price_from_number("preco_num")} AS price,
    {rating("avaliacao")} AS avaliacao_val,
    {price_from_text("frete_valor")} AS frete_price_val,
    left(nullif(frete_prazo, ''), 100) AS prazo_entrega,
    {collection_time("data_coleta")} AS created_at_ts
FROM snapshot_rows
WHERE snapshot_rows.produto IS NOT NULL AND fornecedor IS NOT NULL
"""

KEYED_OBSERVATIONS = f"""
SELECT *, {store_code("fornecedor_name")} AS store_code, {product_code("produto")} AS product_code
FROM ({OBSERVATIONS})
"""


def joined_listings(prefix: str = "") -> str:
    """Build the star join over the four tables whose names start with ``prefix``."""
    return f"""
SELECT id_list, url, price, avaliacao, frete_price, prazo_entrega, created_at,
    id_fornecedor, store.name AS fornecedor, id_seller, seller.name AS seller,
    id_product, brand, product.code AS product_code, model, variante
FROM {prefix}listings listing, {prefix}fornecedores store, {prefix}sellers seller, {prefix}products product
WHERE listing.fk_fornecedor = id_fornecedor AND fk_seller = id_seller AND fk_product = id_product
"""


def tracked_view(prefix: str = "") -> str:
    """Build the query for the cleaned listings of the tracked stores."""
    return f"""
SELECT * FROM (
    SELECT * REPLACE (
            {canonical_store("fornecedor")} AS fornecedor,
            CASE WHEN avaliacao BETWEEN 0 AND 5 THEN avaliacao END AS avaliacao),
        CAST(created_at AS DATE) AS date,
        coalesce(price, 0)::DECIMAL(19, 2) + coalesce(frete_price, 0) AS total_price
    FROM ({joined_listings(prefix)}))
WHERE fornecedor IN ('Magalu', 'KaBuM!')
"""


TRACKED = f"({tracked_view()})"
