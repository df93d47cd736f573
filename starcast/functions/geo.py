"""Coordinate checks and the spatial grid used to compute business density."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, signum, when

# Approximation used by the grid for both axes, regardless of latitude.
KM_PER_DEGREE = 111.0

_MAX_CELL_INDEX = 2.0**62


def has_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are non-null, without checking their range."""
    return latitude.isNotNull() & longitude.isNotNull()


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are in range, following SQL null semantics."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def grid_index(degrees: Column, cell_km: Column) -> Column:
    """Return the cell index along one axis, truncated toward zero (so cell 0 is twice as wide).

    Extreme coordinates are clamped to the outermost cell so an overflow cannot fail the job.
    """
    index = degrees / (cell_km / KM_PER_DEGREE)
    clamped = when(F.abs(index) > _MAX_CELL_INDEX, signum(index) * _MAX_CELL_INDEX)
    return coalesce(clamped, index).cast("bigint")
