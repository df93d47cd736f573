"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def digest(value: Column | str) -> Column:
    """Return a string's SHA-256 truncated to 128 bits, enough to make collisions negligible."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]
