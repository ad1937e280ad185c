"""Tests for extracting links from a single watchlist across column layouts and file formats."""

import pytest

from pricewatch.errors import NoInputError
from pricewatch.operators.watchlist import unpivot_links
from pricewatch.queries import loading
from pricewatch.sources.watchlists import read_links
from tests.support import assert_same_rows, frame, workbook


def test_detects_columns_by_header(spark):
    row = (
        "https://nota.example",
        " TV\xa0 4K ",
        " https://a.example\n",
        "HTTP://b.example",
    )
    watchlist_df = frame(
        spark,
        "obs string, ` Descrição ` string, `loja.url` string, `LINK b` string",
        [row],
    )
    assert_same_rows(
        unpivot_links(watchlist_df), [("TV 4K", "https://a.example", "loja.url")]
    )


def test_infers_link_columns_from_values_when_headers_are_unknown(spark):
    rows = [
        (7, "veja https://a.example", "http pendente"),
        (None, "http://b.example", None),
    ]
    watchlist_df = frame(spark, "numero int, loja string, obs string", rows)
    assert_same_rows(unpivot_links(watchlist_df), [("", "http://b.example", "loja")])
    assert unpivot_links(watchlist_df.drop("loja")).isEmpty()


def test_reads_links_from_excel_and_csv(spark, tmp_path):
    (tmp_path / "lista.xlsx").write_bytes(
        workbook(["Nome", "Link"], ["TV, 4K", "https://a.example"])
    )
    (tmp_path / "lista.csv").write_text('Nome,Link\n"TV, 4K",https://a.example')
    for path in (tmp_path / "lista.xlsx", tmp_path / "lista.csv", tmp_path):
        assert_same_rows(
            read_links(spark, str(path)), [("TV, 4K", "https://a.example", "Link")]
        )


@pytest.mark.parametrize("query", [loading.collect_and_load])
def test_raises_when_watchlist_has_no_valid_links(spark, empty_dir, query):
    with pytest.raises(NoInputError, match="no valid link"):
        query(spark, empty_dir)
