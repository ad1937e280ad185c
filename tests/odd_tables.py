"""Synthetic tables with many ties, nulls, duplicates, orphaned foreign keys and edge-case strings.

Values are sampled from short lists so that rows collide and exercise every conflict resolution rule. The data is
skewed: one product, one seller and one URL each account for about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import page, workbook, write_tables

START = datetime(2025, 3, 1)
LONG_TEXT = "Palavra çãõ 🔥 " * 25

TITLES = [
    *(
        None,
        "",
        " \t",
        "TV LG 4K",
        "tv  lg\xa04k ",
        "Capa Samsung para Apple iPhone 15 - Azul",
        "Pineapple Phone",
    ),
    *(
        "Celular Asus Zen 9 Lite 128 GB (Preto)",
        "Celular Asus Zen 9 Lite Preto 128 GB Novo",
        "sony",
        "LG_TV 64gb",
    ),
    *(
        "Fone Vivo\tPro  Max, rosa",
        "Fone Vivo Pro Max rosa",
        'Tela 6,4" \\ Nokia\nX20',
        "NA",
        "!!!",
        LONG_TEXT,
    ),
]
STORE_NAMES = [
    *(
        None,
        "",
        " ",
        "Magalu",
        " MAGALU ",
        "magazineluiza",
        "KaBuM!",
        "kabum\xa0",
        "KaBuM! via Magalu",
    ),
    *("Magazine Luiza", "São_João & Cia", "***", "Loja Nova", "loja  nova", LONG_TEXT),
]
URLS = [
    *(
        "https://magalu.example/a",
        "https://WWW.KABUM.example:8443/b c",
        "http://web.magazineluiza.example?x=1",
    ),
    *(
        "https://loja.example/magalu",
        "https://loja.example/" + "x" * 600,
        "httpnothing",
        "",
    ),
]
PRICE_TEXTS = [
    *(
        None,
        "",
        "R$ 1.250,40",
        "1250.4",
        "-R$ 7,005",
        " R$\xa09,90 ",
        "r$ 5,00",
        "Grátis",
        "R$ 0,00",
        "2075,30",
    ),
    *(
        "12x de R$ 41,50 ou R$ 498,00",
        "1,2,3",
        "1e3",
        "NaN",
        "R$ 99.999.999.999.999.999,99",
        'a,"b"\r\nc',
    ),
]
RATING_TEXTS = [
    *(
        None,
        "",
        "4,5 de 5",
        "3,9 DE 5",
        "4.555/5",
        "5",
        "5,004",
        "-2",
        "3/10",
        "64",
        "4,1 (9 AVALIAÇÕES)",
    ),
    *("12 avaliações, 4 de 5", "v2 4,0\xa0de\xa05", "ótimo4", "4 de 50", "7 de 5 ou 3"),
]
PRICE_SOURCE_TEXTS = [
    *(
        None,
        "",
        "R$ 9,00 | 9.0 | sel:a; R$ 9,00 | 9.0 | sel:b; R$ 90,00 | 90.0 | jsonld",
        "R$ 5,00 | 5.0 | jso",
    ),
    *(
        "x | 7 | score=3 | sel:c; y | 8.25 | jsonld; z | 1.234 | sel:d; cut |",
        "a | 3.0 | jsonld; b | 3 | sel:e",
    ),
]
JSON_LD_SAMPLES = [
    {"@type": "Product", "offers": {"price": 1250.405, "seller": {"name": " Loja A "}}},
    {
        "@type": ["Product"],
        "offers": [{"lowPrice": "2075,30", "highPrice": " -7.5 "}, "x", [{"price": 1}]],
    },
    {
        "offers": {
            "price": "sob consulta",
            "lowPrice": 0,
            "highPrice": 1e30,
            "seller": {"name": ""},
        }
    },
    {
        "offers": {"price": True, "lowPrice": {"a": "1,00"}, "seller": "Loja B"},
        "aggregateRating": 4,
    },
    {"aggregateRating": {"ratingValue": 5.0, "reviewCount": 0, "ratingCount": 0}},
    {"aggregateRating": {"ratingValue": " 4.85\xa0 stars", "reviewCount": "2480"}},
    {"aggregateRating": {"ratingValue": 0, "reviewCount": "poucas", "ratingCount": 3}},
    {"aggregateRating": {"ratingValue": "0", "reviewCount": 12.9}},
    {"@graph": [{"offers": {"price": 3}}]},
    [
        None,
        7,
        "fim",
        False,
        [{"offers": {"price": 4}}],
        {"offers": {"price": "R$ 1.999,00"}},
    ],
    *(
        '{"offers": {"price": 5}} trailing',
        '{"a": 1}, {"b": 2}',
        "{'a': 1}",
        "[1]]",
        " ",
        "null",
    ),
    '{"aggregateRating": {"ratingValue": 4e0, "reviewCount": 1.5e2}}',
]
HTML_BODIES = [
    '<div class="priceCard">10x de R$ 309,90 <p><strong>R$ <b>2.899,00</b></strong></div><strong>1,00</strong>',
    '<DIV CLASS=price>Por R&#36;&nbsp;99&#44;90<br><span class="OldPrice">120,00</DIV> 3,00',
    '<b title="a > b" data-testid="price-value">R$<!-- 1,11 --> 2.000<sup>,50</sup> ou 7,45</b></i>',
    '<meta itemprop="price" content="8,00"><span itemprop=\'price\'><script>var a = "<p>2,00</p>"</script>9,00',
    '<!-- <span class="price">4,00</span><script type="application/ld+json">{"offers": {"price": 2}}</script> -->',
    '<h4 class="x finalPrice">R$ 0,00</h4><span class="finalPriceOld">6,00</span><style>.price{content:"1,00"}</style>',
    "<p>Vendido e entregue por:  Loja\xa0Boa.Oficial\n</p><p>Vendido por Outra</p>",
    "<p>VENDIDO POR  <b>Alguém</b></p><p>Vendido por Outra</p>",
    '<a title="<!--">1 < 2</a><SCRIPT id=a TYPE=\'application/ld+json\' defer>{"offers": {"price": "77"}}</SCRIPT>',
    '<script data-type="application/ld+json" type="application/json">{"offers": {"price": 6}}</script>',
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)

    def sample_skewed(values: list):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def sample_timestamp() -> datetime:
        day_offset = rng.choice([0, 1, 2, 6, 7, 8, 15, 31, 32, 38, 45])
        return START + timedelta(
            days=day_offset, minutes=rng.choice([0, 120, 150, 180, 211, 1439])
        )

    def sample_timestamp_string() -> str | None:
        edge_cases = [
            None,
            "",
            "2025-06-31 10:00:00",
            "2025-3-1 10:00:00",
            "2025-03-01T10:00:00",
            "2025-03-01 10:00:00\n",
        ]
        return (
            rng.choice(edge_cases) if rng.random() < 0.15 else str(sample_timestamp())
        )

    def make_snapshot_row() -> dict:
        return {
            "produto": sample_skewed(TITLES[::-1][1:] + [LONG_TEXT]),
            "url": sample_skewed([*URLS, None]),
            "fonte_coluna": rng.choice(["link_magalu", "link_kabum", None]),
            "preco": rng.choice(PRICE_TEXTS),
            "preco_num": rng.choice(
                [
                    None,
                    float("nan"),
                    float("inf"),
                    0.0,
                    -5.0,
                    2.675,
                    90.0,
                    90.01,
                    100.0,
                    1e20,
                ]
            ),
            "fornecedor": rng.choice(STORE_NAMES),
            "seller": rng.choice(
                [None, None, "", " Ana ", "ana", "Ana", LONG_TEXT, LONG_TEXT + "x"]
            ),
            "avaliacao": rng.choice(RATING_TEXTS),
            "avaliacoes_qtd": rng.choice(
                [None, float("nan"), -1.0, 0.0, 2.5, 7.0, 12.0, 1e9, 2e9]
            ),
            "frete_valor": rng.choice(PRICE_TEXTS),
            "frete_prazo": rng.choice([None, "", " ", "3 a 6 dias", LONG_TEXT]),
            "data_coleta": sample_timestamp_string(),
            "status": rng.choice(["ok", "erro", "Erro", None]),
            "preco_debug": rng.choice(PRICE_SOURCE_TEXTS),
        }

    def make_listing() -> dict:
        return {
            "url": sample_skewed(
                URLS[:4] + ["", "", f"https://loja.example/{rng.randrange(400)}"]
            ),
            "price": rng.choice([None, 0, -1, 10, 20, 30, 30, 30, 45, 90, 90.01, 9.99]),
            "avaliacao": rng.choice([None, -1, 0, 4.1, 4.2, 4.3, 5, 5, 5.01]),
            "frete_price": rng.choice([None, 0, 10]),
            "prazo_entrega": rng.choice(
                [None, "", "3 a 6 dias", "2\xa0DIAS", "amanhã ", "Ünï 🔥"]
            ),
            "created_at": None if rng.random() < 0.1 else sample_timestamp(),
            "fk_product": sample_skewed(list(range(1, 17))),
            "fk_seller": sample_skewed(list(range(1, 9))),
            "fk_fornecedor": rng.randint(1, 9),
        }

    def make_page_fetch() -> dict:
        html = page(
            *rng.sample(JSON_LD_SAMPLES, rng.randint(0, 3)),
            body="".join(rng.sample(HTML_BODIES, rng.randint(0, 3))),
        )
        return {
            "url": sample_skewed(URLS),
            "html": rng.choice([html, html, html, html, "", None, None]),
            "fetched_at": sample_timestamp(),
            "duracao_s": rng.choice([None, float("nan"), 1.5, 30.25]),
            "erro": rng.choice([None, "", "Timeout"]),
        }

    def make_snapshot_file(index: int) -> tuple:
        header = rng.sample([*make_snapshot_row(), "extra"], rng.randint(11, 15))
        records = [
            [row.get(name) for name in header]
            for row in (make_snapshot_row() for _ in range(rng.randrange(12)))
        ]
        records = [
            [None if cell != cell or cell == float("inf") else cell for cell in record]
            for record in records
        ]
        if index % 3 == 0:
            return (
                f"produtos_scrape_{index} á%20.xlsx",
                sample_timestamp(),
                workbook(header, *records),
            )
        records = [
            rng.choice([record, record, record[:-2], [*record, ""], []])
            for record in records
        ]
        lines = [
            ",".join('"{}"'.format(str(cell).replace('"', '""')) for cell in line)
            for line in [header, *records]
        ]
        text = rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(lines)
        return f"produtos_scrape_{index}.csv", sample_timestamp(), text.encode()

    def make_watchlist_row() -> tuple:
        cells = [
            *URLS,
            None,
            " https://magalu.example/a\n",
            "HTTP://x.example",
            "https://never.example",
            "ver nota",
        ]
        return rng.choice(TITLES), *(rng.choice(cells) for _ in range(4))

    def make_watchlist_file(index: int) -> tuple:
        header = rng.sample(
            [" Produto ", "DESCRIÇÃO", "LINK a", "curl", "obs", "a.b", None, 7, "loja"],
            5,
        )
        rows = [rng.choice([make_watchlist_row(), [], [1.0, 2.5]]) for _ in range(5)]
        return f"lista_{index}.xlsx", workbook(header, *rows)

    def add_duplicates_and_ids(id_column: str, rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
        ]

    invalid_files = [
        ("produtos_scrape_empty.csv", START, b""),
        ("produtos_scrape_latin.csv", START, "produto\nação".encode("latin-1")),
        ("produtos_scrape_cut.xlsx", START, workbook(["produto"])[:200]),
        ("Produtos_scrape_case.csv", START, b"produto\na"),
        ("produtos_scrape_1.csv.tmp", START, b"produto\na"),
    ]
    store_names = [
        "Magalu",
        "KaBuM!",
        "link_magalu",
        "KaBuM! via Magalu",
        " kabum ",
        "Magazine Luiza",
        " ",
        "Magalu",
    ]
    store_codes = [
        "magalu",
        "kabum",
        "link-magalu",
        "kabum-via-magalu",
        "kabum",
        "magazine-luiza",
        "",
        "magalu",
    ]
    # The codes for 'tv lg 4k' and for the product tracked by ``product_code_trend`` are each shared by two products.
    product_codes = ["p_bcad25a47b701d9ebacd", "p_d496093a259d0a554d01"] * 2 + [
        f"p_{index}" for index in range(11)
    ]
    models = [
        "Pro 1",
        " Lite\xa0",
        'a,"b"\r\nMAX',
        "",
        "Pro 1",
        LONG_TEXT[:255],
        "zen",
        "Éclair",
        "NA",
    ]
    return write_tables(
        output_dir,
        watchlist=[make_watchlist_row() for _ in range(12)],
        watchlist_files=[
            *map(make_watchlist_file, range(15)),
            ("cut.xlsx", b"PK"),
            ("blank.xlsx", workbook()),
        ],
        page_fetches=add_duplicates_and_ids(
            "fetch_id", [make_page_fetch() for _ in range(200)]
        ),
        price_checks=[],
        title_checks=[],
        snapshot_files=[*map(make_snapshot_file, range(15)), *invalid_files],
        snapshot_rows=add_duplicates_and_ids(
            "row_id",
            [
                make_snapshot_row() | {"source_file": rng.choice("abc")}
                for _ in range(600)
            ],
        ),
        fornecedores=[
            (store_id, *store)
            for store_id, store in zip(range(8, 0, -1), zip(store_names, store_codes))
        ],
        sellers=[
            (seller_id, rng.choice(["Ana", "ana", "Magalu"]), rng.randint(1, 10))
            for seller_id in (*range(1, 8), 40)
        ],
        products=[
            (
                product_id,
                rng.choice(["Asus", "asus", "", " LG", "*", "Desconhecida"]),
                code,
                rng.choice(models),
                "",
            )
            for product_id, code in zip((*range(1, 15), 70), product_codes)
        ],
        listings=add_duplicates_and_ids(
            "id_list", [make_listing() for _ in range(900)]
        ),
    )


def write_empty_tables(output_dir: Path) -> str:
    names = "watchlist watchlist_files page_fetches price_checks title_checks snapshot_files snapshot_rows".split()
    return write_tables(
        output_dir,
        **dict.fromkeys(
            [*names, "fornecedores", "sellers", "products", "listings"], []
        ),
    )
