"""Business queries: listings, activity, categories, locations and density."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, lit, posexplode

from starcast.operators import (
    activity,
    attributes,
    categories,
    density,
    places,
    radius,
    svd,
)
from starcast.operators import businesses as listings
from starcast.session import run_in_parallel
from starcast.sources.dataset import Dataset
from starcast.storage.scratch import materialize


def current_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's latest record as a typed row, with feature defaults applied."""
    return listings.get_latest_businesses(Dataset(spark, folder).businesses)


def business_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count check-ins, photos and tips per business, including businesses with no record."""
    dataset = Dataset(spark, folder)
    totals = activity.aggregate_activity(dataset.activity_events, dataset.businesses)
    return activity.activity_counts(totals)


def business_attribute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each business's latest attributes, even nested ones, to a row per numeric feature."""
    feature_lists = attributes.attribute_lists(Dataset(spark, folder).businesses)
    # With plain `inline`, Spark would infer a non-empty filter and evaluate each array again.
    return feature_lists.select("business_id", inline_outer("features")).dropna(
        subset="feature"
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each category across all business records."""
    return categories.category_counts(Dataset(spark, folder).businesses).drop(
        "first_seen"
    )


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the 30 most frequent categories, which form the multi-hot encoding vocabulary."""
    return categories.top_categories(
        categories.category_counts(Dataset(spark, folder).businesses)
    )


def category_multi_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-hot encode each business's categories over the 30-category vocabulary."""
    records = Dataset(spark, folder).businesses
    latest = listings.get_latest_businesses(records, "categories")
    return categories.with_category_flags(latest, categories.fit_vocabulary(records))


def category_weighted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean business stars per category, weighted by review count."""
    records = Dataset(spark, folder).businesses
    totals = categories.category_totals(records)
    return categories.category_weighted_ratings(
        totals, listings.mean_business_stars(records)
    )


def business_category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating of each business's categories."""
    records = Dataset(spark, folder).businesses
    latest, totals = run_in_parallel(
        spark,
        lambda: materialize(
            listings.get_latest_business_records(records, "stars", "categories"),
            "businesses",
        ),
        lambda: materialize(categories.category_totals(records), "categories"),
    )
    return categories.business_category_ratings(
        latest, totals, listings.mean_stars(latest)
    )


def category_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Project each business's full set of categories onto ten SVD components."""
    latest = listings.get_latest_businesses(
        Dataset(spark, folder).businesses, "categories"
    )
    components = svd.category_components(latest)
    singular_values = lit(components.singular_values).cast("array<double>")
    coordinates = posexplode("coordinates").alias("index", "coordinate")
    return components.table.select("business_id", coordinates).select(
        "business_id",
        (col("index") + 1).alias("component"),
        singular_values[col("index")].alias("singular_value"),
        "coordinate",
    )


def city_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the business record count and mean stars per city, without normalizing city names."""
    totals = places.aggregate_stars_by_location(
        Dataset(spark, folder).businesses, "city"
    )
    return places.compute_location_means(totals, "city_stars")


def state_city_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean stars for each business's state and (state, city)."""
    return places.state_city_ratings(Dataset(spark, folder).businesses)


def grid_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count business records per grid cell at 500 m, 1 km and 5 km resolution."""
    return density.count_records_per_cell(Dataset(spark, folder).businesses)


def business_densities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business's density at three cell sizes, or the median if it has no position."""
    return density.compute_business_densities(Dataset(spark, folder).businesses)


def density_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median density per cell size, the fallback for businesses with no position."""
    records = Dataset(spark, folder).businesses
    positions = density.get_latest_positions(records)
    return density.compute_density_medians(
        positions, density.count_records_per_cell(records)
    )


def radius_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count the businesses within 500 m of each business, the exact counterpart of grid density."""
    return radius.compute_radius_density(Dataset(spark, folder).businesses)
