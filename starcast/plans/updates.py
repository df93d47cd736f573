"""Queries that persist a table, merge newer data into it and return the result.

Each query applies the new batch twice to simulate a retried delivery. The merges are idempotent.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.refresh import StoredBusinessFeatures
from starcast.jobs.retraining import ModelRegistry
from starcast.jobs.stored import (
    StoredActivity,
    StoredBusinesses,
    StoredProfiles,
    StoredUsers,
)
from starcast.models.boosting import QUICK_SETTINGS, BoostingSettings
from starcast.operators import activity, profiles
from starcast.operators.businesses import mean_business_stars
from starcast.session import run_in_parallel, create_local_dataframe
from starcast.sources.archive import restore_delivery_to_scratch, load_archived_delivery
from starcast.sources.dataset import Dataset
from starcast.storage.scratch import materialize, create_scratch_folder

_ACTIVITY_FILES = ("checkin.json", "photo.json", "tip.json")
_DELIVERY_ATTEMPTS = 2


def upsert_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered business records and return the updated table."""
    dataset = Dataset(spark, folder)
    store = StoredBusinesses(spark, create_scratch_folder(spark, "businesses"))
    _, delivery = run_in_parallel(
        spark,
        lambda: store.merge(dataset.businesses, "export"),
        lambda: load_archived_delivery(dataset, "business.json"),
    )
    for _ in range(_DELIVERY_ATTEMPTS):
        store.merge(delivery.businesses, "delivery")
    return store.read()


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered user records and return all users with recomputed tenure."""
    dataset = Dataset(spark, folder)
    store = StoredUsers(spark, create_scratch_folder(spark, "users"))
    _, delivery = run_in_parallel(
        spark,
        lambda: store.merge(dataset.users, "export"),
        lambda: load_archived_delivery(dataset, "user.json"),
    )
    for _ in range(_DELIVERY_ATTEMPTS):
        store.merge(delivery.users, "delivery")
    return store.read()


def merge_activity_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered check-ins, photos and tips and return the updated activity counts."""
    dataset = Dataset(spark, folder)
    store = StoredActivity(spark, create_scratch_folder(spark, "activity"))
    initial_counts = activity.aggregate_activity(
        dataset.activity_events, dataset.businesses
    )
    _, delivery = run_in_parallel(
        spark,
        lambda: store.merge(initial_counts, "export"),
        lambda: load_archived_delivery(dataset, *_ACTIVITY_FILES),
    )
    for _ in range(_DELIVERY_ATTEMPTS):
        store.merge(activity.aggregate_activity(delivery.activity_events), "delivery")
    return store.read()


def refresh_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build profiles from the training ratings, then merge the validation ratings as a batch."""
    dataset = Dataset(spark, folder)
    facts = materialize(profiles.get_latest_business_facts(dataset.businesses), "facts")
    business_mean = mean_business_stars(dataset.businesses)
    store = StoredProfiles(spark, create_scratch_folder(spark, "profiles"))
    store.merge(
        profiles.compute_profile_totals(dataset.train, facts, business_mean), "train"
    )
    for _ in range(_DELIVERY_ATTEMPTS):
        store.merge(
            profiles.compute_profile_totals(dataset.val, facts, business_mean), "val"
        )
    return store.read()


def refresh_business_features(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh business features from a delivery, including for indirectly affected businesses."""
    dataset = Dataset(spark, folder)
    store = StoredBusinessFeatures(
        spark, create_scratch_folder(spark, "business-features")
    )
    _, delivery = run_in_parallel(
        spark,
        lambda: store.refresh(dataset.businesses, dataset.activity_events, "export"),
        lambda: load_archived_delivery(dataset, "business.json", *_ACTIVITY_FILES),
    )
    for _ in range(_DELIVERY_ATTEMPTS):
        store.refresh(delivery.businesses, delivery.activity_events, "delivery")
    return store.read().table


def retrain_after_delivery(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Retrain after a full delivery, serve the better model and return both versions' metrics."""
    dataset = Dataset(spark, folder)
    registry = ModelRegistry(spark, save_to or create_scratch_folder(spark, "served"))
    delivery = restore_delivery_to_scratch(dataset)
    for _ in range(_DELIVERY_ATTEMPTS):
        metrics_by_version = registry.take_in(dataset, delivery, "delivery", settings)
    return create_local_dataframe(
        spark,
        [
            (version, *astuple(metrics))
            for version, metrics in metrics_by_version.items()
        ],
        "model_version string, n_history bigint, business_mean double, user_mean double, "
        "n_rated bigint, n_unknown bigint, rmse double, serving boolean",
    )
