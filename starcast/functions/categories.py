"""Tokenization (exact or trimmed) and multi-hot encoding of business category lists."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_remove,
    coalesce,
    lit,
    split,
    transform,
    when,
)

from starcast.functions.text import is_blank, trimmed

VOCABULARY_SIZE = 30
FLAG_NAMES = tuple(f"category_{index:02d}" for index in range(VOCABULARY_SIZE))


def exact_tokens(categories: Column) -> Column:
    """Split on ', ' without trimming. Null or blank input returns an empty array."""
    empty_array = array().cast("array<string>")
    return when(~is_blank(categories), split(categories, ", ")).otherwise(empty_array)


def trimmed_names(categories: Column) -> Column:
    """Split on commas, trim whitespace and drop empty tokens."""
    tokens = split(coalesce(categories, lit("")), ",")
    return array_remove(transform(tokens, trimmed), "")


def matched_categories(categories: Column, vocabulary: Iterable[str]) -> Column:
    """Return the distinct vocabulary entries found in `exact_tokens(categories)`."""
    vocabulary_array = lit(list(vocabulary)).cast("array<string>")
    return array_intersect(vocabulary_array, exact_tokens(categories))


def category_flags(tokens: Column, vocabulary: Iterable[str]) -> list[Column]:
    """Return one 0/1 column per name in `FLAG_NAMES`, zero-padded beyond the vocabulary."""
    flags = [array_contains(tokens, category).cast("int") for category in vocabulary]
    flags += [lit(0)] * (VOCABULARY_SIZE - len(flags))
    return [flag.alias(name) for flag, name in zip(flags, FLAG_NAMES, strict=True)]
