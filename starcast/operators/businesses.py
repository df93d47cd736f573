"""Parse and deduplicate business records into one typed row per business."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from starcast.functions.attributes import (
    DEFAULT_PRICE,
    PRICE_KEY,
    TV_KEY,
    flag_attribute,
    integer_attribute,
)
from starcast.operators.ordering import get_latest_records

# Default for records with no city and for businesses with no record.
UNKNOWN_CITY = "UNKNOWN"

LISTING_FIELDS = (
    "stars",
    "review_count",
    "is_open",
    "price_range",
    "has_tv",
    "city",
    "categories",
    "latitude",
    "longitude",
)


def listings(records: DataFrame) -> DataFrame:
    """Parse each record into `line_no`, `business_id` and the `LISTING_FIELDS`."""
    attributes = col("attributes")
    parsed_cols = {
        "price_range": integer_attribute(attributes, PRICE_KEY, DEFAULT_PRICE),
        "has_tv": flag_attribute(attributes, TV_KEY),
    }
    return records.withColumns(parsed_cols).select(
        "line_no", "business_id", *LISTING_FIELDS
    )


def listings_with_default_coordinates(records: DataFrame) -> DataFrame:
    """Return `listings` with missing coordinates filled with 0, as the features expect."""
    return listings(records).fillna(0.0, ["latitude", "longitude"])


def get_latest_businesses(records: DataFrame, *fields: str) -> DataFrame:
    """Return the given listing fields (all by default) from each business's latest record."""
    return get_latest_business_records(
        listings_with_default_coordinates(records), *(fields or LISTING_FIELDS)
    )


def get_latest_business_records(records: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields, unchanged, from each business's latest record."""
    projected = records.select("business_id", "line_no", *fields)
    return get_latest_records(projected, "business_id").drop("line_no")


def mean_business_stars(records: DataFrame) -> float:
    """Return the unweighted mean stars of the latest records, used to impute unknown businesses."""
    return mean_stars(get_latest_business_records(records, "stars"))


def mean_stars(businesses: DataFrame) -> float:
    """Return the unweighted mean stars of a table already deduplicated by business."""
    mean = businesses.agg(avg("stars")).first()[0]
    if mean is None:
        raise ValueError("there are no business records")
    return mean
