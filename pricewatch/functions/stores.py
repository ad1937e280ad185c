"""Normalize store names and map URL hosts to stores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, when

from pricewatch.functions.text import contains_any, non_empty, slugify, trim
from pricewatch.schemas import CODE_LENGTH
from pricewatch.vocabulary import TRACKED_STORES, UNKNOWN_STORE, Store


def store_code(name: Column) -> Column:
    """Return the store's natural key in the warehouse: its lowercase slug, which may be ''."""
    return slugify(lower(name), CODE_LENGTH)


def store_name(text: Column) -> Column:
    """Return the trimmed store name, or ``UNKNOWN_STORE`` if it is blank."""
    return coalesce(non_empty(trim(text)), lit(UNKNOWN_STORE))


def tracked_store_name(
    name: Column, stores: Sequence[Store] = TRACKED_STORES
) -> Column:
    """Return the canonical name of the tracked store with a matching alias, or null for untracked stores."""
    return coalesce(
        *[when(contains_any(name, store.aliases), store.name) for store in stores]
    )


def canonical_store(name: Column, stores: Sequence[Store] = TRACKED_STORES) -> Column:
    """Return the name used in reports: the canonical name for tracked stores, otherwise the trimmed name."""
    return coalesce(tracked_store_name(name, stores), store_name(name))


def url_host(url: Column) -> Column:
    """Return the lowercase host and port, or '' if the URL has no '://'. Unlike ``parse_url``, this accepts spaces."""
    return lower(_authority(url))


def url_site(url: Column, stores: Sequence[Store] = TRACKED_STORES) -> Column:
    """Return the site label of the tracked store whose alias appears in the URL's host, or '' if none does."""
    host = _authority(url)
    return coalesce(
        *[when(contains_any(host, store.aliases), store.site) for store in stores],
        lit("")
    )


def default_seller(url: Column, stores: Sequence[Store] = TRACKED_STORES) -> Column:
    """Return the name of the store whose site label appears in the URL's host, or null. Other aliases are ignored."""
    host = _authority(url)
    return coalesce(
        *[when(contains_any(host, [store.site]), store.name) for store in stores]
    )


def _authority(url: Column) -> Column:
    return regexp_extract(url, "://([^/?#]*)", 1)
