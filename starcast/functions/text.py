"""Whitespace handling and strict parsing of numbers and dates."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, when

# Characters with the Unicode White_Space property. By default, Spark's trim only removes spaces.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Anchored with \A and \z because Java's $ also matches before a trailing newline.
_BLANK_PATTERN = rf"\A[{WHITE_SPACE}]*\z"
_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only whitespace, or null for null input."""
    return text.rlike(_BLANK_PATTERN)


def plain_integer(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer. Return null for anything else."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def plain_decimal(text: Column) -> Column:
    """Parse a number such as 4, -1 or 3.5. Return null for NaN, exponents and anything else."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def readable_date(text: Column) -> Column:
    """Parse a valid date such as 2010-01-05 or 2010-1-5. Return null for anything else."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
