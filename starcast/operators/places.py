"""Mean stars by city and state. Records are not deduplicated, and null forms its own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from starcast.operators.businesses import UNKNOWN_CITY, get_latest_business_records
from starcast.operators.joins import lookup_join
from starcast.storage.scratch import materialize


def aggregate_stars_by_location(records: DataFrame, *location_cols: str) -> DataFrame:
    """Compute `n_records` and `star_total`, grouped by `location_cols`."""
    return records.groupBy(*location_cols).agg(
        count("*").alias("n_records"), F.sum("stars").alias("star_total")
    )


def compute_location_means(totals: DataFrame, output_col: str) -> DataFrame:
    """Replace `star_total` with each location's mean stars in `output_col`."""
    return totals.withColumn(output_col, col("star_total") / col("n_records")).drop(
        "star_total"
    )


def with_location_rating(
    businesses: DataFrame, totals: DataFrame, prefix: str
) -> DataFrame:
    """Add the location's record count and mean stars as `<prefix>_records` and `<prefix>_stars`."""
    # Struct equality is null-safe for fields, so null locations still match in the join.
    join_key = struct(*totals.drop("n_records", "star_total").columns).alias("_place")
    ratings = compute_location_means(totals, f"{prefix}_stars").select(
        join_key, col("n_records").alias(f"{prefix}_records"), f"{prefix}_stars"
    )
    return lookup_join(businesses.select("*", join_key), ratings, "_place").drop(
        "_place"
    )


def state_city_ratings(records: DataFrame) -> DataFrame:
    """Return the record count and mean stars for each business's state and (state, city)."""
    latest = get_latest_business_records(records, "state_code", "city")
    city_totals = materialize(
        aggregate_stars_by_location(records, "state_code", "city"), "cities"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("n_records", "star_total"))
    state_totals = materialize(
        city_totals.groupBy("state_code").agg(*sum_exprs), "states"
    )
    return with_location_rating(
        with_location_rating(latest, state_totals, "state"), city_totals, "local"
    )


def compute_unknown_city_stars(city_totals: DataFrame) -> float | None:
    """Return the mean stars of records with no city, or None if there are no such records."""
    unknown_row = (
        compute_location_means(city_totals, "stars")
        .filter(col("city") == UNKNOWN_CITY)
        .first()
    )
    return unknown_row and unknown_row.stars
