"""User queries: accounts, rating history and derived profiles."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import categories, history, profiles, users
from starcast.operators.attributes import attribute_lists
from starcast.operators.businesses import get_latest_businesses, mean_business_stars
from starcast.sources.dataset import Dataset


def _get_business_facts_and_mean(dataset: Dataset) -> tuple[DataFrame, float]:
    return profiles.get_latest_business_facts(dataset.businesses), mean_business_stars(
        dataset.businesses
    )


def current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest typed record per user, with tenure as of the most recent sign-up date."""
    return users.get_current_users(Dataset(spark, folder).users).table


def history_with_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Join each training and validation rating to the facts of the rated business."""
    dataset = Dataset(spark, folder)
    return profiles.with_business_facts(
        dataset.folds("train", "val"), *_get_business_facts_and_mean(dataset)
    )


def user_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each user's ratings into one sorted list."""
    return history.build_rating_lists(Dataset(spark, folder).history)


def user_rating_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate each user's sorted ratings, for histories too large to fit in one row."""
    return history.paginate_user_ratings(Dataset(spark, folder).history)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Average the stars, review count, price and coordinates of the businesses each user rated."""
    dataset = Dataset(spark, folder)
    return profiles.build_user_profiles(
        dataset.history, *_get_business_facts_and_mean(dataset)
    )


def leave_one_out_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a user profile per rated pair, excluding that business to mimic an unseen pair."""
    dataset = Dataset(spark, folder)
    return profiles.build_leave_one_out_profiles(
        dataset.history, *_get_business_facts_and_mean(dataset)
    )


def user_attribute_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Average each business attribute over the businesses each user rated."""
    dataset = Dataset(spark, folder)
    return profiles.build_attribute_profiles(
        dataset.history, attribute_lists(dataset.businesses)
    )


def user_category_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's rating count, share and mean stars per vocabulary category."""
    dataset = Dataset(spark, folder)
    vocabulary = categories.fit_vocabulary(dataset.businesses)
    latest_businesses = get_latest_businesses(dataset.businesses, "categories")
    return profiles.build_category_profiles(
        dataset.history, latest_businesses, vocabulary
    )


def user_review_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's bias: the mean of published business stars minus the user's rating."""
    dataset = Dataset(spark, folder)
    return profiles.compute_review_bias(
        dataset.history, *_get_business_facts_and_mean(dataset)
    )
