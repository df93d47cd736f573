"""Queries that replay stored tables through the streaming jobs and return the final table.

Each job processes its input in several micro-batches and is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.boosting import QUICK_SETTINGS, BoostingSettings
from starcast.operators.baseline import Baseline
from starcast.plans.models import build_trained_workspace
from starcast.sources.archive import get_archived_headers
from starcast.sources.dataset import Dataset
from starcast.storage.scratch import create_scratch_folder
from starcast.streaming import tables
from starcast.streaming.ingest import RatingIngest
from starcast.streaming.job import replay


def stream_score_pairs(
    spark: SparkSession, folder: str, settings: BoostingSettings = QUICK_SETTINGS
) -> DataFrame:
    """Score a stream of test pairs with a saved model and feature store."""
    dataset = Dataset(spark, folder)
    workspace = build_trained_workspace(dataset, settings)
    return replay(
        dataset,
        tables.StreamedPredictions(workspace, create_scratch_folder(spark, "scored")),
    )


def stream_ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a stream of rating lines and append them to a table exactly once."""
    dataset = Dataset(spark, folder)
    headers = get_archived_headers(dataset.table("csv_lines"))
    job = RatingIngest(spark, create_scratch_folder(spark, "ratings"), headers)
    return replay(dataset, job)


def stream_business_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of out-of-order records, keeping the latest for each business."""
    job = tables.StreamedBusinesses(spark, create_scratch_folder(spark, "businesses"))
    return replay(Dataset(spark, folder), job)


def stream_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update user profiles from a stream of training ratings."""
    dataset = Dataset(spark, folder)
    job = tables.StreamedProfiles(
        dataset.businesses, create_scratch_folder(spark, "profiles")
    )
    return replay(dataset, job)


def stream_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running check-in, photo and tip counts from three streams."""
    job = tables.StreamedActivity(spark, create_scratch_folder(spark, "activity"))
    return replay(Dataset(spark, folder), job)


def stream_monthly_tips(spark: SparkSession, folder: str) -> DataFrame:
    """Count tips per business and calendar month, including late-arriving tips."""
    job = tables.StreamedMonthlyTips(spark, create_scratch_folder(spark, "tips"))
    return replay(Dataset(spark, folder), job)


def stream_error_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline's running RMSE and error bins after all actual ratings have arrived."""
    dataset = Dataset(spark, folder)
    baseline = Baseline.fit(dataset.users, dataset.businesses)
    job = tables.StreamedErrors(baseline, create_scratch_folder(spark, "errors"))
    return replay(dataset, job)
