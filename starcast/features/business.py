"""The 45 business features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starcast.features.summary import BusinessSummary
from starcast.functions.categories import FLAG_NAMES
from starcast.operators import categories, density, places
from starcast.operators.activity import ACTIVITY_COUNTS, activity_counts
from starcast.operators.profiles import get_default_business_facts
from starcast.session import run_in_parallel, create_local_dataframe
from starcast.storage.versions import VersionedFolder

# Business feature names, in model input order.
BUSINESS_FEATURES = (
    "business_stars",
    "business_reviews",
    "city_stars",
    "is_open",
    "price_range",
    "latitude",
    "longitude",
    *ACTIVITY_COUNTS,
    "has_tv",
    "category_stars",
    *density.CELL_SIZES,
    *FLAG_NAMES,
)

_VOCABULARY_SCHEMA = "category_rank int, category string, n_listings bigint"


@dataclass(frozen=True)
class BusinessFeatures:
    """Feature table with one row per business, plus its metadata.

    `fallbacks` maps feature names, in order, to their default values for unknown businesses.
    `vocabulary` maps each flag's category to its listing count.
    """

    table: DataFrame
    fallbacks: dict
    vocabulary: dict[str, int]

    def write(self, folder: VersionedFolder) -> dict:
        """Write the tables without publishing a version, and return their manifest entry."""
        rows = [
            (rank, *entry)
            for rank, entry in enumerate(self.vocabulary.items(), start=1)
        ]
        vocabulary_df = create_local_dataframe(folder.spark, rows, _VOCABULARY_SCHEMA)
        table_entry, vocabulary_entry = run_in_parallel(
            folder.spark,
            lambda: folder.write_table(self.table, "businesses"),
            lambda: folder.write_table(vocabulary_df, "vocabulary"),
        )
        return {
            "table": table_entry,
            "vocabulary": vocabulary_entry,
            "fallbacks": self.fallbacks,
        }

    @classmethod
    def read(cls, folder: VersionedFolder, entry: dict) -> "BusinessFeatures":
        vocabulary = categories.collect_vocabulary(
            folder.read_table(entry["vocabulary"])
        )
        return cls(folder.read_table(entry["table"]), entry["fallbacks"], vocabulary)


def fit_business_features(
    summary: BusinessSummary, business_mean: float
) -> BusinessFeatures:
    """Fit features for every business that has a record or any activity.

    Only the vocabulary and four scalars are computed eagerly; the table stays lazy. Each feature
    group is reduced to one narrow row per business before being joined on `business_id`.
    """
    unknown_city_stars, density_medians, vocabulary = run_in_parallel(
        summary.listings.sparkSession,
        lambda: places.compute_unknown_city_stars(summary.cities),
        lambda: density.collect_density_medians(summary.positions, summary.cells),
        lambda: categories.collect_vocabulary(
            categories.top_categories(summary.tokens)
        ),
    )
    fallbacks = dict.fromkeys(BUSINESS_FEATURES, 0) | {
        **get_default_business_facts(business_mean),
        "city_stars": (
            business_mean if unknown_city_stars is None else unknown_city_stars
        ),
        "is_open": 1,
        "category_stars": business_mean,
        **density_medians,
    }

    listings = summary.listings.withColumnsRenamed(
        {"stars": "business_stars", "review_count": "business_reviews"}
    )
    joined = activity_counts(summary.activity)
    for feature_group in (
        places.with_location_rating(listings, summary.cities, "city"),
        categories.business_category_ratings(
            listings, summary.categories, business_mean
        ),
        density.compute_located_densities(summary.positions, summary.cells),
    ):
        joined = joined.join(feature_group, "business_id", "left")
    with_flags = categories.with_category_flags(joined, vocabulary)
    table = fill_missing_features(
        with_flags.select("business_id", *BUSINESS_FEATURES), fallbacks
    )
    return BusinessFeatures(table, fallbacks, vocabulary)


def fill_missing_features(df: DataFrame, fallbacks: dict) -> DataFrame:
    """Fill null features after a left join, preserving a null `is_open` for known businesses."""
    is_known = col("business_stars").isNotNull()
    is_open = when(is_known, col("is_open")).otherwise(fallbacks.get("is_open"))
    fill_values = {
        name: value for name, value in fallbacks.items() if name != "is_open"
    }
    return df.withColumn("is_open", is_open).fillna(fill_values)
