"""Exact fixed-radius neighbour counts for businesses.

Positions are converted to 3D Cartesian points, avoiding special cases at the poles and the
antimeridian, and bucketed into cubes as wide as the radius. Adjacent cubes are compared by bounding
box. If all or none of their point pairs are within the radius, they are resolved in bulk. If both
cubes have few points, the points are compared pairwise. Otherwise both are subdivided, as in an
octree. This avoids an all-pairs comparison in dense areas and never collects more than `leaf_size`
points into a list.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    count,
    explode,
    expr,
    greatest,
    inline,
    radians,
    rint,
    shiftright,
    sin,
    struct,
    when,
)

from starcast.functions.geo import has_valid_coordinates
from starcast.operators.density import get_latest_positions
from starcast.operators.joins import lookup_join
from starcast.session import get_shuffle_partitions
from starcast.storage.scratch import materialize

EARTH_RADIUS_KM = 6371.0
LEAF_SIZE = 256

# Coordinates are integers, scaled so that the radius is 2^38. Subdividing a cube is then a bit
# shift, and after 38 levels each cube is a single point, which guarantees termination.
_RADIUS_BITS = 38
_RADIUS_SQUARED = float(4**_RADIUS_BITS)
_AXES = ["x", "y", "z"]


def compute_radius_density(
    records: DataFrame, radius_km: float = 0.5, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Count the businesses within a great-circle radius of each business with valid coordinates.

    The count, `n_within`, includes the business itself.
    """
    positions = get_latest_positions(records).filter(
        has_valid_coordinates(col("latitude"), col("longitude"))
    )
    business_points = _to_cartesian(positions, radius_km)
    points = materialize(
        business_points.groupBy(*_AXES).agg(count("*").alias("weight")), "points"
    )
    counts = _sum_weights_within_radius(points, leaf_size)
    return lookup_join(business_points, counts, _AXES, "inner").select(
        "business_id", "n_within"
    )


def _to_cartesian(positions: DataFrame, radius_km: float) -> DataFrame:
    """Convert positions to integer (x, y, z), scaled so a `radius_km` arc has a chord of 2^38."""
    scale = 2**_RADIUS_BITS / (2 * math.sin(radius_km / EARTH_RADIUS_KM / 2))
    lat = radians("latitude")
    lon = radians("longitude")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    coords = [
        rint(u * scale).cast("bigint").alias(a)
        for u, a in zip(unit_vector, _AXES, strict=True)
    ]
    # Trigonometric results can differ in the last bit between machines, so compute them only once.
    return materialize(positions.select("business_id", *coords), "positions")


def _sum_weights_within_radius(points: DataFrame, leaf_size: int) -> DataFrame:
    partial_counts, unresolved = [], None
    for shift in range(_RADIUS_BITS, -1, -1):
        cube = struct(*(shiftright(axis, shift).alias(axis) for axis in _AXES))
        points = points.withColumn("cube", cube)
        pairs = (
            _find_adjacent_cubes(points)
            if unresolved is None
            else _subdivide_cube_pairs(unresolved, points)
        )
        pairs = materialize(_classify_cube_pairs(pairs, leaf_size), "cube-pairs")
        partial_counts += [
            _count_neighbours_by_cube(points, pairs),
            _count_neighbours_by_point(points, pairs),
        ]

        unresolved = pairs.filter("action = 'halve'")
        if unresolved.isEmpty():
            break
        cubes_to_split = unresolved.select("cube").distinct()
        points = lookup_join(points.drop("parent"), cubes_to_split, "cube", "left_semi")
        points = materialize(points.withColumnRenamed("cube", "parent"), "points")
    all_counts = reduce(DataFrame.unionByName, partial_counts)
    return all_counts.groupBy(*_AXES).agg(F.sum("credit").alias("n_within"))


def _compute_bounding_boxes(points: DataFrame, *keys: str) -> DataFrame:
    """Compute each cube's bounding box, point count and total weight as the `box` struct."""
    bounds = ", ".join(f"min({a}) AS min_{a}, max({a}) AS max_{a}" for a in _AXES)
    box = expr(f"struct(count(*) AS n, sum(weight) AS weight, {bounds})")
    return points.groupBy(*keys, "cube").agg(box.alias("box"))


def _find_adjacent_cubes(points: DataFrame) -> DataFrame:
    """Pair each non-empty cube with itself and each adjacent non-empty cube, as `other`."""
    neighbours_sql = ", ".join(
        f"struct(cube.x + {x} AS x, cube.y + {y} AS y, cube.z + {z} AS z)"
        for x, y, z in itertools.product((-1, 0, 1), repeat=3)
    )
    boxes = _compute_bounding_boxes(points)
    candidates = boxes.selectExpr("*", f"explode(array({neighbours_sql})) AS other")
    return candidates.join(boxes.toDF("other", "other_box"), "other")


def _subdivide_cube_pairs(unresolved: DataFrame, points: DataFrame) -> DataFrame:
    """Expand each unresolved cube pair into all pairs of their non-empty octants."""
    boxes = _compute_bounding_boxes(points, "parent")
    return (
        unresolved.selectExpr("cube AS parent", "other AS other_parent")
        .join(boxes, "parent")
        .join(boxes.toDF("other_parent", "other", "other_box"), "other_parent")
    )


def _classify_cube_pairs(pairs: DataFrame, leaf_size: int) -> DataFrame:
    """Prune cube pairs that are farther apart than the radius and assign the rest an `action`."""
    min_dist_sq = " + ".join(
        f"pow(greatest(box.min_{a} - other_box.max_{a}, other_box.min_{a} - box.max_{a}, 0), 2)"
        for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(box.max_{a} - other_box.min_{a}, other_box.max_{a} - box.min_{a}), 2)"
        for a in _AXES
    )
    action = (
        when(expr(max_dist_sq) <= _RADIUS_SQUARED, "all")
        .when(greatest("box.n", "other_box.n") <= leaf_size, "compare")
        .otherwise("halve")
    )
    return pairs.filter(expr(min_dist_sq) <= _RADIUS_SQUARED).select(
        "cube",
        "other",
        col("other_box.weight").alias("other_weight"),
        action.alias("action"),
    )


def _count_neighbours_by_cube(points: DataFrame, pairs: DataFrame) -> DataFrame:
    within_radius = pairs.filter("action = 'all'").groupBy("cube")
    counts = within_radius.agg(F.sum("other_weight").alias("credit"))
    return lookup_join(points, counts, "cube", "inner").select(*_AXES, "credit")


def _count_neighbours_by_point(points: DataFrame, pairs: DataFrame) -> DataFrame:
    leaf_pairs = pairs.filter("action = 'compare'").select("cube", "other")
    leaf_points = lookup_join(
        points, leaf_pairs.select("cube").distinct(), "cube", "left_semi"
    )
    leaves = leaf_points.groupBy("cube").agg(
        collect_list(struct(*_AXES, "weight")).alias("own")
    )
    dist_sq = " + ".join(f"pow({axis} - near.{axis}, 2)" for axis in _AXES)
    return (
        leaf_pairs.join(leaves.toDF("other", "others"), "other")
        # The rows are few but expensive, so repartition explicitly to stop AQE coalescing them.
        .repartition(get_shuffle_partitions(points.sparkSession), "cube")
        .join(leaves, "cube")
        .select(inline("own"), "others")
        .select(*_AXES, explode("others").alias("near"))
        .filter(expr(dist_sq) <= _RADIUS_SQUARED)
        .select(*_AXES, col("near.weight").alias("credit"))
    )
