"""Tests for matching seller names with a case- and accent-insensitive collation."""

import pytest

from pricewatch import schemas
from pricewatch.operators.dimensions import LoadRules
from pricewatch.plans.load import load_snapshot
from pricewatch.runtime.session import settings
from pricewatch.sources.warehouse import Warehouse
from pricewatch.vocabulary import CASE_ACCENT_INSENSITIVE_COLLATION
from tests.support import NO_BROADCAST, assert_same_rows, frame, write_tables

COLLATION_RULES = LoadRules(seller_collation=CASE_ACCENT_INSENSITIVE_COLLATION)

# (seller name, store, expected seller ID with the collation, expected seller ID without it)
SELLERS = [
    ("Loja São João", "Loja", 8, 8),
    ("LOJA SAO JOAO", "Loja", 8, 9),
    ("Loja Sa\N{COMBINING TILDE}o João", "Loja", 8, 10),
    ("Loja  São João", "Loja", 9, 11),
    ("Loja São-João", "Loja", 10, 12),
    ("loja sao joao", "Outra", 11, 13),
    ("josé", "Loja", 3, 7),
    ("Jose", "Loja", 3, 14),
]


@pytest.mark.parametrize(
    "rules, options",
    [(COLLATION_RULES, {}), (COLLATION_RULES, NO_BROADCAST), (LoadRules(), {})],
)
def test_seller_name_variants_are_deduplicated_only_with_collation(
    spark, tmp_path, rules, options
):
    existing_sellers = [(3, "JOSÉ", 1), (7, "josé", 1)]
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path, fornecedores=[(1, "Loja", "loja")], sellers=existing_sellers
        ),
    )
    # Repeat two spellings of one name often enough to trigger hot-key salting.
    cases = list(enumerate(SELLERS + SELLERS[:2] * 2000))
    rows = [
        {"row_id": n, "produto": "TV", "seller": name, "fornecedor": store}
        for n, (name, store, *_) in cases
    ]
    expected = [
        (n, collated_id if rules == COLLATION_RULES else exact_id)
        for n, (*_, collated_id, exact_id) in cases
    ]
    with settings(spark, options):
        for _ in range(2 if options else 1):
            result = load_snapshot(
                warehouse,
                frame(spark, schemas.SNAPSHOT_ROWS, rows),
                keep=["row_id"],
                rules=rules,
            )
            assert_same_rows(result.listings.select("row_id", "fk_seller"), expected)
    sellers = sorted(warehouse.sellers.read().collect())
    assert sellers[:3] == [*existing_sellers, (8, "Loja São João", 1)] and sellers[-1][
        0
    ] == max(n for _, n in expected)
