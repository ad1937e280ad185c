"""Parse ratings (0 to 5) and review counts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    replace,
    translate,
    when,
)

from pricewatch.functions.text import (
    SPACE,
    WORD_END,
    WORD_START,
    clean_whitespace,
    contains_any,
    first_match,
)
from pricewatch.schemas import RATING

# A score with an explicit scale, as in '4,5 de 5' or '4.5/5', and a standalone score.
SCALED_SCORE = rf"(?i)(\d+(?:[.,]\d+)?){SPACE}*(?:de|/){SPACE}*5{WORD_END}"
LOOSE_SCORE = rf"{WORD_START}(\d+(?:[.,]\d+)?){WORD_END}"

# Decimal scores used to build a page's rating label: standalone, or followed by a 5.
BARE_DECIMAL = r"\A\d+[.,]\d+\z"
DECIMAL_OUT_OF_FIVE = r"(\d+[.,]\d+)\s*(?:/|de)?\s*5"

# A count with dots as thousands separators. Unanchored, so '2480' parses as 248.
COUNT = r"\d{1,3}(?:\.\d{3})*"

_AT_MOST_FIVE = r"\A0*(?:[0-4](?:\.\d+)?|5(?:\.0+)?)\z"


def parse_rating(text: Column) -> Column:
    """Extract a rating. Return null if it is missing or above 5, or if the text is a review count."""
    is_review_count = contains_any(text, ["avaliaç"]) & ~contains_any(
        text, ["de 5", "/5"]
    )
    score = coalesce(
        first_match(text, SCALED_SCORE, 1), regexp_extract(text, LOOSE_SCORE, 1)
    )
    # Validate the range before casting, since the cast would round 5,004 to a valid 5.00.
    valid_score = regexp_extract(translate(score, ",", "."), _AT_MOST_FIVE, 0)
    return when(~is_review_count, valid_score.try_cast(RATING))


def valid_rating(rating: Column) -> Column:
    """Return the stored rating, or null if it is outside the range 0 to 5."""
    return when(rating.between(0, 5), rating)


def rating_label(text: Column) -> Column:
    """Format a page's rating like '4,5 de 5', without validating its range.

    Fall back to the cleaned text if it has no decimal score.
    """
    cleaned = clean_whitespace(text)
    score = coalesce(
        first_match(cleaned, BARE_DECIMAL), first_match(cleaned, DECIMAL_OUT_OF_FIVE, 1)
    )
    return coalesce(concat(translate(score, ".", ","), lit(" de 5")), cleaned)


def review_count(text: Column) -> Column:
    """Extract the first count from text such as '1.367 opiniões'. Return null if there is none."""
    return replace(first_match(text, COUNT), lit(".")).try_cast("long")
