"""User profile features derived from the businesses each user rated.

Profiles are stored as sums and a count. These can be updated by addition and subtraction, so they
serve batch, streaming and leave-one-out profiles without ever collecting a user's ratings.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    try_divide,
)

from starcast.functions.attributes import DEFAULT_PRICE
from starcast.functions.categories import matched_categories
from starcast.functions.numbers import snap_to_zero
from starcast.operators.businesses import get_latest_businesses
from starcast.operators.joins import repartition_by_key, lookup_join
from starcast.operators.sizing import increase_parallelism

# Maps each profile feature to the business column that it averages.
PROFILE_SOURCE_COLUMNS = {
    "profile_stars": "business_stars",
    "profile_reviews": "business_reviews",
    "profile_price": "price_range",
    "profile_latitude": "latitude",
    "profile_longitude": "longitude",
}
_FACT_FIELDS = ("stars", "review_count", "price_range", "latitude", "longitude")


def get_default_business_facts(business_mean: float) -> dict:
    """Return the default values imputed for a business with no record."""
    return {
        "business_stars": business_mean,
        "business_reviews": 0,
        "price_range": DEFAULT_PRICE,
        "latitude": 0.0,
        "longitude": 0.0,
    }


def get_default_profile(business_mean: float) -> dict[str, float]:
    """Return the cold-start profile for a user with no ratings."""
    defaults = get_default_business_facts(business_mean)
    return {
        feature: float(defaults[column])
        for feature, column in PROFILE_SOURCE_COLUMNS.items()
    }


def get_latest_business_facts(records: DataFrame) -> DataFrame:
    """Return the profile source columns from each business's latest record."""
    return select_business_facts(get_latest_businesses(records, *_FACT_FIELDS))


def select_business_facts(businesses: DataFrame) -> DataFrame:
    """Select the profile source columns from already deduplicated businesses."""
    facts = businesses.select("business_id", *_FACT_FIELDS)
    return facts.toDF("business_id", *PROFILE_SOURCE_COLUMNS.values())


def with_business_facts(
    ratings: DataFrame, facts: DataFrame, business_mean: float
) -> DataFrame:
    """Add the business facts and a `known` flag to each rating, using defaults if unmatched."""
    joined = lookup_join(ratings, facts.withColumn("known", lit(True)), "business_id")
    filled = joined.fillna(
        {"known": False, **get_default_business_facts(business_mean)}
    )
    return filled.select(*ratings.columns, "known", *PROFILE_SOURCE_COLUMNS.values())


def build_profile_sum_exprs() -> list[Column]:
    """Build aggregate expressions that sum `n_ratings` and each profile source column."""
    sum_exprs = [
        F.sum(col(column).cast("double")).alias(column)
        for column in PROFILE_SOURCE_COLUMNS.values()
    ]
    return [F.sum("n_ratings").alias("n_ratings"), *sum_exprs]


def compute_profile_totals(
    ratings: DataFrame, facts: DataFrame, business_mean: float
) -> DataFrame:
    """Compute `n_ratings` and the sum of each profile source column per user."""
    enriched = with_business_facts(
        ratings.select("user_id", "business_id"), facts, business_mean
    )
    return (
        enriched.withColumn("n_ratings", lit(1))
        .groupBy("user_id")
        .agg(*build_profile_sum_exprs())
    )


def compute_profile_means(totals: DataFrame) -> DataFrame:
    """Convert the totals to the five profile features, preserving all other columns."""
    means = {
        feature: col(column) / col("n_ratings")
        for feature, column in PROFILE_SOURCE_COLUMNS.items()
    }
    return totals.withColumns(means).drop(*PROFILE_SOURCE_COLUMNS.values())


def build_user_profiles(
    ratings: DataFrame, facts: DataFrame, business_mean: float
) -> DataFrame:
    """Average the business facts over each user's ratings; a business rated twice counts twice."""
    return compute_profile_means(compute_profile_totals(ratings, facts, business_mean))


def build_leave_one_out_profiles(
    ratings: DataFrame, facts: DataFrame, business_mean: float
) -> DataFrame:
    """Build a profile per rated pair, excluding all of the user's ratings of that business."""
    enriched = with_business_facts(
        ratings.select("user_id", "business_id"), facts, business_mean
    )
    source_cols = PROFILE_SOURCE_COLUMNS.values()
    by_pair = repartition_by_key(enriched, "user_id", ratings).groupBy(
        "user_id", "business_id"
    )
    pair_stats = by_pair.agg(
        count("*").alias("n_own"),
        *(first(column).alias(column) for column in source_cols),
    )
    totals = compute_profile_totals(ratings, facts, business_mean).withColumnsRenamed(
        {column: f"total_{column}" for column in source_cols}
    )
    n_other = col("n_ratings") - col("n_own")
    means = []
    for feature, column in PROFILE_SOURCE_COLUMNS.items():
        other_total = col(f"total_{column}") - col("n_own") * col(column)
        means.append(snap_to_zero(try_divide(other_total, n_other)).alias(feature))
    return (
        lookup_join(pair_stats, totals, "user_id", "inner", keys_from=ratings)
        .select("user_id", "business_id", n_other.alias("n_other"), *means)
        .fillna(get_default_profile(business_mean))
    )


def compute_review_bias(
    ratings: DataFrame, facts: DataFrame, business_mean: float
) -> DataFrame:
    """Average the published stars minus the user's rating, per user; positive means harsher."""
    return (
        with_business_facts(ratings, facts, business_mean)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"),
            count_if(~col("known")).alias("n_unknown"),
            snap_to_zero(avg(col("business_stars") - col("stars"))).alias(
                "review_bias"
            ),
        )
    )


def build_attribute_profiles(
    ratings: DataFrame, attribute_lists: DataFrame
) -> DataFrame:
    """Average each attribute feature per user, over ratings that have it and over all ratings."""
    pairs = increase_parallelism(ratings.select("user_id", "business_id"))
    enriched = lookup_join(pairs, attribute_lists, "business_id", "inner")
    totals = (
        repartition_by_key(enriched, "user_id", ratings)
        .select("user_id", inline("features"))
        .groupBy("user_id", "feature")
        .agg(count("*").alias("n_ratings"), F.sum("feature_value").alias("total"))
    )
    return _with_user_rating_count(totals, ratings).select(
        "user_id",
        "feature",
        "n_ratings",
        (col("total") / col("n_ratings")).alias("mean_known"),
        (col("total") / col("n_all")).alias("mean_all"),
    )


def build_category_profiles(
    ratings: DataFrame, businesses: DataFrame, vocabulary: Iterable[str]
) -> DataFrame:
    """Compute the rating count, share and mean stars per user and vocabulary category."""
    matched = matched_categories(col("categories"), vocabulary).alias("flagged")
    enriched = lookup_join(
        ratings, businesses.select("business_id", matched), "business_id", "inner"
    )
    totals = (
        enriched.select("user_id", "stars", explode("flagged").alias("category"))
        .groupBy("user_id", "category")
        .agg(count("*").alias("n_ratings"), avg("stars").alias("mean_stars"))
    )
    share = (col("n_ratings") / col("n_all")).alias("share")
    return _with_user_rating_count(totals, ratings).select(
        "user_id", "category", "n_ratings", share, "mean_stars"
    )


def _with_user_rating_count(totals: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each user's total rating count as `n_all`."""
    counts = ratings.groupBy("user_id").agg(count("*").alias("n_all"))
    return lookup_join(totals, counts, "user_id", "inner", keys_from=ratings)
