"""Test page extraction against Python's built-in HTML and JSON parsers and on handwritten pages."""

import json
from functools import cache

import pytest

from pricewatch import schemas
from pricewatch.queries import streams
from tests.brute_force import Page
from tests.support import assert_same_rows, frame, read_stored_rows


@cache
def parsed_pages(folder: str) -> list[Page]:
    return [
        Page(fetch)
        for fetch in read_stored_rows(folder, "page_fetches")
        if fetch["html"] is not None
    ]


def make_fetches(spark, *html_pages, url="https://www.kabum.example/1"):
    return frame(
        spark,
        schemas.PAGE_FETCHES,
        [(fetch_id, url, html) for fetch_id, html in enumerate(html_pages)],
    )


def test_stream_page_offers(spark, any_dir):
    sorted_pages = sorted(
        parsed_pages(any_dir), key=lambda p: (p.fetch["fetched_at"], p.id)
    )
    latest_by_url = {p.fetch["url"]: p for p in sorted_pages}
    expected = [
        (url, p.id, p.fetch["fetched_at"], p.best()[1], p.seller()[0], p.rating()[0])
        for url, p in latest_by_url.items()
    ]
    assert_same_rows(streams.stream_page_offers(spark, any_dir), expected)
