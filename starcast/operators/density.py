"""Business density per grid cell, computed for three cell sizes in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from starcast.functions.geo import grid_index, has_coordinates
from starcast.operators.businesses import get_latest_business_records
from starcast.operators.joins import lookup_join
from starcast.session import run_in_parallel
from starcast.storage.scratch import materialize

# Maps each density feature to its cell side length in kilometres.
CELL_SIZES = {"density_500m": 0.5, "density_1km": 1.0, "density_5km": 5.0}

CELL_KEY = ["cell_km", "cell_lat", "cell_lon"]


def filter_with_coordinates(records: DataFrame) -> DataFrame:
    """Keep only the records that have both coordinates."""
    return records.filter(has_coordinates(col("latitude"), col("longitude")))


def get_latest_positions(records: DataFrame) -> DataFrame:
    """Return each business's last known position, ignoring records without coordinates."""
    return get_latest_business_records(
        filter_with_coordinates(records), "latitude", "longitude"
    )


def _assign_grid_cells(positions: DataFrame) -> DataFrame:
    exploded = positions.withColumn("cell_km", explode(lit(list(CELL_SIZES.values()))))
    index_cols = {
        "cell_lat": grid_index(col("latitude"), col("cell_km")),
        "cell_lon": grid_index(col("longitude"), col("cell_km")),
    }
    return exploded.withColumns(index_cols).drop("latitude", "longitude")


def count_records_per_cell(records: DataFrame) -> DataFrame:
    """Count records with coordinates, including superseded ones, per occupied cell of each size."""
    cells = _assign_grid_cells(filter_with_coordinates(records))
    return cells.groupBy(*CELL_KEY).agg(count("*").alias("n_records"))


def compute_located_densities(
    positions: DataFrame, cell_counts: DataFrame
) -> DataFrame:
    """Compute the three density features for each business with a known position."""
    joined = lookup_join(_assign_grid_cells(positions), cell_counts, CELL_KEY, "inner")
    density_cols = [
        F.max(when(col("cell_km") == km, col("n_records"))).cast("double").alias(name)
        for name, km in CELL_SIZES.items()
    ]
    return joined.groupBy("business_id").agg(*density_cols)


def compute_density_medians(positions: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Compute the exact median density over businesses per cell size, or 1 if none has a position.

    The median aggregate keeps one counter per distinct density. Distinct cell counts sum to at most
    the number of records N, so there are fewer than sqrt(2 N) counters.
    """
    business_counts = (
        _assign_grid_cells(positions).groupBy(*CELL_KEY).agg(count("*").alias("n"))
    )
    cells = business_counts.join(cell_counts, CELL_KEY)
    stats = []
    for km in CELL_SIZES.values():
        weight = when(col("cell_km") == km, col("n")).otherwise(0)
        median = percentile("n_records", 0.5, weight)
        stats.append(
            struct(
                lit(km).alias("cell_km"),
                coalesce(F.sum(weight), lit(0)).alias("n_businesses"),
                coalesce(median, lit(1.0)).alias("median_density"),
            )
        )
    return cells.agg(array(*stats).alias("sizes")).select(inline("sizes"))


def collect_density_medians(
    positions: DataFrame, cell_counts: DataFrame
) -> dict[str, float]:
    """Collect the three median densities, keyed by feature name."""
    by_size = dict(
        compute_density_medians(positions, cell_counts).drop("n_businesses").collect()
    )
    return {name: by_size[km] for name, km in CELL_SIZES.items()}


def compute_business_densities(records: DataFrame) -> DataFrame:
    """Compute densities for every business, imputing the medians where `located` is false."""
    positions, cell_counts = run_in_parallel(
        records.sparkSession,
        lambda: materialize(get_latest_positions(records), "positions"),
        lambda: materialize(count_records_per_cell(records), "cells"),
    )
    medians = collect_density_medians(positions, cell_counts)
    densities = compute_located_densities(positions, cell_counts).withColumn(
        "located", lit(True)
    )
    all_businesses = (
        records.select("business_id").distinct().join(densities, "business_id", "left")
    )
    filled = all_businesses.fillna({"located": False, **medians})
    return filled.select("business_id", "located", *CELL_SIZES)
