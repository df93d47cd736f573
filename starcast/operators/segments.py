"""Business segments for reporting, and the distribution of ratings across them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

# HyperLogLog with 2^14 registers has a standard error of 0.8% and is nearly exact on small sets.
_SKETCH_BITS = 14


def explode_business_segments(
    businesses: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Explode each dimension's segment array into a row per business, `dimension` and `segment`."""
    dimension_structs = [
        struct(
            lit(name).alias("dimension"),
            segments.cast("array<string>").alias("segments"),
        )
        for name, segments in dimensions.items()
    ]
    by_dimension = businesses.select("business_id", inline(array(*dimension_structs)))
    return by_dimension.select(
        "business_id", "dimension", explode("segments").alias("segment")
    )


def estimate_distinct_raters(ratings: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the exact `n_ratings` and approximate distinct user count `n_raters` per segment.

    HyperLogLog sketches are built once per business and then merged for each segment.
    """
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("raters")
    return (
        ratings.groupBy("business_id")
        .agg(count("*").alias("n"), sketch)
        .join(segments, "business_id")
        .groupBy("dimension", "segment")
        .agg(
            F.sum("n").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("raters")).alias("n_raters"),
        )
    )


def find_dominant_businesses(
    ratings: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return exact counts for businesses with at least `1 / share_denominator` of all ratings."""
    counts = ratings.groupBy("business_id").agg(count("*").alias("n_ratings"))
    with_total = counts.withColumn("n_total", ratings.select(count("*")).scalar())
    return with_total.filter(col("n_ratings") * share_denominator >= col("n_total"))
