"""Category statistics: frequencies, the vocabulary, and mean stars by category and business.

Category-level statistics include every business record, even superseded ones. Business-level values
use only the latest record of each business.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from starcast.functions.categories import (
    VOCABULARY_SIZE,
    category_flags,
    exact_tokens,
    trimmed_names,
)
from starcast.operators.joins import lookup_join


def category_counts(records: DataFrame) -> DataFrame:
    """Compute each exact token's frequency (`n_listings`) and first occurrence (`first_seen`)."""
    tokens = posexplode(exact_tokens(col("categories"))).alias("place", "category")
    return (
        records.select("line_no", tokens)
        .groupBy("category")
        .agg(
            count("*").alias("n_listings"),
            F.min(struct("line_no", "place")).alias("first_seen"),
        )
    )


def top_categories(counts: DataFrame, top_n: int = VOCABULARY_SIZE) -> DataFrame:
    """Rank the `top_n` most frequent `category_counts` rows, breaking ties by first occurrence."""
    entry = struct(
        (-col("n_listings")).alias("rarity"), "first_seen", "category", "n_listings"
    )
    top_entries = counts.select(entry.alias("entry")).orderBy("entry").limit(top_n)
    ranked = top_entries.agg(sort_array(collect_list("entry")).alias("entries"))
    return ranked.select(posexplode("entries").alias("place", "entry")).select(
        (col("place") + 1).alias("category_rank"), "entry.category", "entry.n_listings"
    )


def collect_vocabulary(ranked: DataFrame) -> dict[str, int]:
    """Collect `top_categories` output into a category-to-count mapping, ordered by rank."""
    return {row.category: row.n_listings for row in sorted(ranked.collect())}


def fit_vocabulary(records: DataFrame) -> dict[str, int]:
    """Return the most frequent business categories and their counts, ordered by rank."""
    return collect_vocabulary(top_categories(category_counts(records)))


def with_category_flags(businesses: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Replace `categories` with a multi-hot encoding: one flag column per vocabulary entry."""
    tokenized = businesses.withColumn("categories", exact_tokens(col("categories")))
    flags = category_flags(col("categories"), vocabulary)
    return tokenized.select("*", *flags).drop("categories")


def category_totals(records: DataFrame) -> DataFrame:
    """Aggregate `n_listings`, `reviews` and review-weighted `star_total` per trimmed category."""
    category = explode(trimmed_names(col("categories"))).alias("category")
    return (
        records.select(
            category, "stars", col("review_count").cast("double").alias("reviews")
        )
        .groupBy("category")
        .agg(
            count("*").alias("n_listings"),
            F.sum("reviews").alias("reviews"),
            F.sum(col("stars") * col("reviews")).alias("star_total"),
        )
    )


def category_weighted_ratings(totals: DataFrame, business_mean: float) -> DataFrame:
    """Compute review-weighted mean stars per trimmed category, or `business_mean` if unreviewed."""
    reviews = col("reviews")
    weighted_stars = when(reviews > 0, col("star_total") / reviews).otherwise(
        business_mean
    )
    return totals.select(
        "category",
        "n_listings",
        reviews.try_cast("bigint").alias("total_reviews"),
        weighted_stars.alias("weighted_stars"),
    )


def business_category_ratings(
    businesses: DataFrame, totals: DataFrame, business_mean: float
) -> DataFrame:
    """Average the weighted ratings of the exact category tokens in each business's latest record.

    Ratings are keyed by trimmed name, so unspaced or whitespace-padded tokens do not match.
    Unmatched tokens and businesses without tokens both fall back to `business_mean`.
    """
    token = explode_outer(exact_tokens(col("categories"))).alias("category")
    tokens = businesses.select("business_id", token)
    joined = lookup_join(
        tokens, category_weighted_ratings(totals, business_mean), "category"
    )
    return joined.groupBy("business_id").agg(
        count("category").alias("n_tokens"),
        (count("category") - count("weighted_stars")).alias("n_missed"),
        avg(coalesce("weighted_stars", lit(business_mean))).alias("category_stars"),
    )
