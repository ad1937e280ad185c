"""Test the change tracking that keeps incrementally refreshed standings consistent with a full recompute."""

from datetime import date
from pathlib import Path

import pytest

from pricewatch import schemas
from pricewatch.operators.changes import difference
from pricewatch.operators.tallies import mean_price, mean_rating
from pricewatch.plans import load, repair
from pricewatch.runtime.location import Location
from pricewatch.sources import tables
from pricewatch.sources.tables import Table, read_table
from pricewatch.sources.warehouse import Warehouse
from tests.support import assert_same_rows, frame, write_tables


def make_listing(
    listing_id: int,
    product_id: int,
    day: int | None,
    price: object = 10,
    seller: int = 1,
) -> dict:
    foreign_keys = {"fk_product": product_id, "fk_seller": seller, "fk_fornecedor": 1}
    return foreign_keys | {
        "id_list": listing_id,
        "url": "",
        "price": price,
        "created_at": day and f"2025-03-{day:02d} 10:00:00",
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse where listing 4 references a missing seller and listing 5 a missing product."""
    listings = [make_listing(1, 1, 1), make_listing(2, 1, 5, 20), make_listing(3, 2, 2)]
    listings += [make_listing(4, 2, 9, 7, seller=2), make_listing(5, 3, 4)]
    products = [
        (product_id, "LG", f"p_{product_id}", "TV", "") for product_id in (1, 2)
    ]
    dimensions = {
        "fornecedores": [(1, "kabum", "kabum")],
        "sellers": [(1, "Ana", 1)],
        "products": products,
    }
    return Warehouse(spark, write_tables(tmp_path, listings=listings, **dimensions))


@pytest.mark.parametrize("job", [repair.repair_warehouse])
def test_maintenance_logs_exact_changes_without_full_table_diff(
    spark, warehouse, monkeypatch, job
):
    warehouse.products.append(
        frame(spark, schemas.PRODUCTS, [(4, "LG", "p_1", "TV", "")])
    )
    bad_rows = [
        make_listing(6, 1, 1),
        make_listing(7, 1, None),
        make_listing(8, 1, None),
        make_listing(9, 1, 7, 900),
        make_listing(10, 4, 3),
    ]
    warehouse.listings.append(frame(spark, schemas.LISTINGS, bad_rows + bad_rows[-2:]))
    before = warehouse.listings.follow("follower")
    monkeypatch.setattr(
        tables,
        "difference",
        lambda *_: pytest.fail("Both versions were compared as a whole"),
    )
    job(warehouse)
    after = warehouse.listings.follow("follower")
    expected = difference(
        before.rows.select(*schemas.LISTINGS.names), after.rows
    ).collect()
    assert expected
    assert_same_rows(
        after.changes_since(before.position).drop("date", "month"), expected
    )


def test_difference_detects_duplicates_and_values_moved_between_null_columns(spark):
    old_df = frame(
        spark,
        "id long, a int, b int",
        [(1, 5, None), (2, 1, 1), (2, 1, 1), (2, 1, 1), (3, None, None)],
    )
    new_df = frame(
        spark,
        "b int, a int, id long",
        [(5, None, 1), (1, 1, 2), (None, None, 3), (0, 0, 4)],
    )
    assert_same_rows(
        difference(old_df, new_df),
        [(1, 5, None, -1), (1, None, 5, 1), (2, 1, 1, -2), (4, 0, 0, 1)],
    )


def test_changes_are_retained_for_lagging_consumers_up_to_log_limit(
    spark, tmp_path, monkeypatch
):
    def append_listing(listing_id: int) -> Path:
        table.append(frame(spark, schemas.LISTINGS, [make_listing(listing_id, 1, 1)]))
        return tmp_path / table.batches()[-1]

    table = Table(
        Location(spark, str(tmp_path)), schemas.LISTINGS, time_column="created_at"
    )
    start_position = table.follow("slow").position
    _ = table.follow("quick")
    batch_path = append_listing(1)
    table.follow("quick").acknowledge()
    table.compact()
    changes_df = table.follow("slow").changes_since(start_position)
    assert_same_rows(
        changes_df.select("id_list", "date", "change"), [(1, date(2025, 3, 1), 1)]
    )

    monkeypatch.setattr(tables, "_MOST_LOGGED_WRITES", 1)
    append_listing(2)
    table.compact()
    assert not batch_path.exists() and not table.follow("slow").knows_changes_since(
        start_position
    )
    assert not table.follow("slow").knows_changes_since("file:/another/table#4")
