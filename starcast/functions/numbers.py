"""Numeric column helpers shared by the predictors and statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    isnan,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

MIN_STARS = 1.0
MAX_STARS = 5.0

_ZERO_TOLERANCE = 1e-9
_ROUNDING_ERROR = 1e-11


def clip(value: Column, low: float = MIN_STARS, high: float = MAX_STARS) -> Column:
    """Clip the value to [low, high], by default the star range. Null and NaN pass through."""
    return (
        when(value < low, low)
        .when((value > high) & ~isnan(value), high)
        .otherwise(value)
    )


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values left by floating-point cancellation with exactly 0."""
    return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)


def is_non_constant(low: Column, high: Column) -> Column:
    """Return whether the range from `low` to `high` exceeds floating-point rounding error.

    Means of identical values can differ in their last digits and must still count as constant.
    """
    return high - low > greatest(F.abs(low), F.abs(high)) * _ROUNDING_ERROR


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of doubles."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def random_vector(key_col: str, size: int, seed: int = 0) -> Column:
    """Return a roughly unit-norm vector to initialize a solver, deterministic per key and seed."""
    scale = (3 / size) ** 0.5 / 2**63
    indices = sequence(lit(1), lit(size))
    return transform(indices, lambda i: xxhash64(key_col, i, lit(seed)) * scale)
