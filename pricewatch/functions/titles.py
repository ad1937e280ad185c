"""Derive the product key, brand, model and variant from free-text product titles."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_replace,
    sha1,
    split,
    substring,
    upper,
    when,
)

from pricewatch.functions.text import (
    SPACE,
    any_of,
    clean_whitespace,
    first_match,
    non_empty,
    slugify,
    trim,
    whole_word,
)
from pricewatch.schemas import NAME_LENGTH
from pricewatch.vocabulary import BRANDS, COLOURS, UNKNOWN_BRAND

# A storage size such as '256GB', and the delimiters that end a model name.
STORAGE = rf"\d{{2,4}}{SPACE}?GB"
MODEL_END = r"[-|,(]"

MIN_MODEL_LENGTH = 3
SLUG_LENGTH = 80


def product_code(title: Column) -> Column:
    """Return the product's natural key. Titles that differ only in case or whitespace get the same key."""
    return concat(lit("p_"), substring(sha1(lower(clean_whitespace(title))), 1, 20))


def product_brand(title: Column, brands: Sequence[str] = BRANDS) -> Column:
    """Return the first of ``brands`` that appears in the title as a whole word, or ``UNKNOWN_BRAND``."""
    brand_matches = [
        when(title.rlike(whole_word(re.escape(brand))), brand) for brand in brands
    ]
    return coalesce(*brand_matches, lit(UNKNOWN_BRAND))


def product_model(title: Column, brands: Sequence[str] = BRANDS) -> Column:
    """Extract the text between the brand and the first delimiter. Fall back to the full title if it is too short."""
    # Regex alternatives are tried in order, so this strips everything through the highest-priority brand.
    brand_prefix_pattern = "|".join(
        f".*?{whole_word(re.escape(brand))}" for brand in brands
    )
    return model_after_brand(
        regexp_replace(title, rf"(?s)\A(?:{brand_prefix_pattern})", ""), title
    )


def model_after_brand(after_brand: Column, title: Column) -> Column:
    """Extract the model from ``after_brand``: the text following the brand, or the full title if it has no brand."""
    model = regexp_replace(
        trim(split(after_brand, MODEL_END, 2)[0]), f"{SPACE}{{2,}}", " "
    )
    valid_model = first_match(model, f"(?s).{{{MIN_MODEL_LENGTH},}}")
    return substring(coalesce(valid_model, trim(title)), 1, NAME_LENGTH)


def product_colour(title: Column, colours: Sequence[str] = COLOURS) -> Column:
    """Return the first colour in the title, capitalised, or null if there is none."""
    return initcap(first_match(title, whole_word(any_of(colours))))


def product_variant(title: Column, colours: Sequence[str] = COLOURS) -> Column:
    """Return the title's first storage size and first colour, such as '256GB Preto', or '' if it has neither."""
    return concat_ws(
        " ",
        upper(first_match(title, whole_word(STORAGE))),
        product_colour(title, colours),
    )


def product_title(brand: Column, model: Column) -> Column:
    """Build the product's display title for reports."""
    return coalesce(
        non_empty(trim(concat_ws(" ", trim(brand), trim(model)))), lit("Produto")
    )


def product_slug(brand: Column, model: Column, code: Column) -> Column:
    """Build the slug that names a product's output. A long model name truncates the code, so slugs may collide."""
    slug = slugify(concat_ws("-", brand, model, code), SLUG_LENGTH)
    return coalesce(non_empty(slug), lit("produto"))


def series_label(model: Column) -> Column:
    """Build the legend label for a model's price series."""
    return concat(lit(" "), model)
