"""Unicode-aware text cleaning. Spark's built-in ``trim`` and ``\\s`` miss tabs or non-breaking spaces."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
)

# Fragments for use inside regex character classes.
SPACE = r"\p{IsWhite_Space}"
ALPHANUMERIC = r"\p{L}\p{N}"

WORD_START = f"(?<![{ALPHANUMERIC}_])"
WORD_END = f"(?![{ALPHANUMERIC}_])"

# Every character with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680{}\u2028\u2029\u202f\u205f\u3000".format(
    "".join(map(chr, range(0x2000, 0x200B)))
)


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_whitespace(text: Column) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space. Return '' for null."""
    return F.trim(regexp_replace(coalesce(text, lit("")), f"{SPACE}+", " "))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first match of ``pattern``. Return null if there is no match."""
    return non_empty(regexp_extract(text, pattern, group))


def any_of(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings."""
    return "|".join(map(re.escape, literals))


def whole_word(pattern: str) -> str:
    """Build a case-insensitive regex that matches ``pattern`` with no adjacent letter, digit or underscore."""
    # The lookahead rejects most positions far more cheaply than the Unicode lookbehind would.
    return f"(?iu)(?={pattern}){WORD_START}(?:{pattern}){WORD_END}"


def contains_any(text: Column, literals: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal strings, ignoring case."""
    return text.rlike(f"(?iu){any_of(literals)}")


def slugify(text: Column, max_length: int) -> Column:
    """Build a hyphen-separated alphanumeric slug, truncated to ``max_length``. Case and accents are preserved."""
    cleaned = regexp_replace(text, f"[^{ALPHANUMERIC}{SPACE}_-]+", "")
    hyphenated = regexp_replace(cleaned, f"[{SPACE}_-]+", "-")
    return substring(btrim(hyphenated, lit("-")), 1, max_length)


def word_set(text: Column) -> Column:
    """Return the distinct alphanumeric tokens in the lowercased text."""
    return array_distinct(regexp_extract_all(lower(text), lit(f"[{ALPHANUMERIC}]+"), 0))
