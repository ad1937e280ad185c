"""Parse and format Brazilian currency, which uses dots for thousands and a decimal comma: ``R$ 1.250,40``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    rint,
    translate,
)
from pyspark.sql.types import DataType

from pricewatch.functions.text import first_match, trim
from pricewatch.schemas import MONEY

CURRENCY = "R$"

# Matches an amount in free text. Unanchored, so '2075,30' (no thousands separator) matches as '075,30'.
AMOUNT = r"\d{1,3}(?:\.\d{3})*,\d{2}"

# Captures AMOUNT in full-page scans. Skips long runs of thousands groups instead of retrying at each group.
AMOUNT_SCAN = rf"({AMOUNT})|\d{{1,3}}(?:\.\d{{3}})*(?=\.\d{{3}})"

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d{1,3})?"


def parse_number(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type`` if the entire string is a numeric literal; otherwise return null.

    A plain cast would also accept 'NaN', 'Infinity' and '1d'.
    """
    return first_match(text, rf"\A{_DECIMAL}{_EXPONENT}\z").try_cast(data_type)


def price_from_number(number: Column) -> Column:
    """Round a number to cents, with ties away from zero. Return null for NaN, infinity or overflow."""
    return number.try_cast(MONEY)


def price_from_text(text: Column) -> Column:
    """Parse the entire string as a price. Return null for text such as 'Grátis' or 'R$ 20,00 no boleto'.

    Dots are always treated as thousands separators, so '1250.4' parses as 12504.00.
    """
    normalized = trim(translate(replace(text, lit(CURRENCY)), ",. ", "."))
    return first_match(normalized, rf"\A{_DECIMAL}\z").try_cast(MONEY)


def find_amount(text: Column) -> Column:
    """Extract the first amount string, such as '1.250,40', from free text. Return null if there is none."""
    return first_match(text, AMOUNT)


def parse_amount(amount_text: Column) -> Column:
    """Parse an amount string such as '1.250,40'. Return null on overflow."""
    return translate(amount_text, ",.", ".").try_cast(MONEY)


def format_amount(value: Column) -> Column:
    """Format the absolute value as an amount string such as '1.250,40'."""
    return translate(format_number(F.abs(value), 2), ",.", ".,")


def add_currency_symbol(amount_text: Column) -> Column:
    """Prefix an amount string with the currency symbol. Return '' for null."""
    return coalesce(concat(lit(f"{CURRENCY} "), amount_text), lit(""))


def to_hundredths(value: Column) -> Column:
    """Convert a price or rating to a whole number of hundredths, stored as a double.

    Sums are exact up to 2**53, so means are independent of partitioning and equal means compare
    equal. Unlike decimal sums, they use native floating-point arithmetic and cannot overflow.
    """
    return rint(value.cast("double") * 100)
