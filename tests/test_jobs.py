"""Tests for job failure recovery, idempotent reruns and incremental merges."""

from contextlib import contextmanager

import pytest

from starcast.jobs.refresh import StoredBusinessFeatures
from starcast.jobs.stored import (
    StoredActivity,
    StoredBusinesses,
    StoredProfiles,
    StoredUsers,
)
from starcast.operators import activity, profiles
from starcast.operators.businesses import mean_business_stars
from starcast.plans import businesses_sql, features_sql, updates_sql, users_sql
from starcast.sources.dataset import Dataset
from starcast.storage import merged
from starcast.storage.versions import VersionedFolder
from tests.datasets import write_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

# `line_no` ranges that split the edge-case tables into three batches, oldest first.
BATCH_FILTERS = ["line_no < 4e10", "line_no BETWEEN 4e10 AND 1e11", "line_no > 1e11"]


@contextmanager
def stopped_before_publishing():
    """Simulate a job failure after its data is written but before it is published."""

    def fail_publish(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "publish", fail_publish)
        yield


@pytest.fixture
def frequent_folds(monkeypatch):
    monkeypatch.setattr(merged, "LAYERS_PER_FOLD", 2)


def test_merge_tracks_origin_across_batches_and_failed_publish(
    spark, tmp_path, frequent_folds
):
    def create_batch(name: str, ids: str, stars: float):
        rows = [{"business_id": id_, "stars": stars, "review_count": 1} for id_ in ids]
        return Dataset(spark, write_tables(tmp_path / name, businesses=rows)).businesses

    def read_rows():
        return collect_sorted_rows(
            store.read().select("business_id", "stars", "origin")
        )

    store = StoredBusinesses(spark, str(tmp_path / "table"))
    store.merge(create_batch("export", "ab", 1.0), "export")
    first_batch = create_batch("first", "bc", 2.0)
    with stopped_before_publishing():
        store.merge(first_batch, "first")
    assert read_rows() == [("a", 1.0, "stored"), ("b", 1.0, "stored")]
    assert store.merge(first_batch, "first")
    assert store.merge(create_batch("second", "c", 3.0), "second")
    assert not store.merge(first_batch, "first")
    assert read_rows() == [
        ("a", 1.0, "stored"),
        ("b", 2.0, "replaced"),
        ("c", 3.0, "new"),
    ]


def test_incremental_user_merge_matches_full_recompute(
    awkward, tmp_path, frequent_folds
):
    store = StoredUsers(awkward.spark, str(tmp_path))
    for batch_filter in BATCH_FILTERS:
        store.merge(awkward.users.filter(batch_filter), batch_filter)
    actual = store.read().drop("origin").toArrow()
    expected = run_sql(awkward.folder, users_sql.CURRENT_ACCOUNTS)
    assert_same_rows(actual, expected.select(actual.column_names))


def get_batch_events(dataset: Dataset, batch_filter: str):
    """Return a batch's check-in events, plus all photos and tips for the second batch."""
    is_second_batch = str(batch_filter == BATCH_FILTERS[1])
    photos = dataset.photos.filter(is_second_batch)
    tips = dataset.tips.filter(is_second_batch)
    return activity.activity_events(dataset.checkins.filter(batch_filter), photos, tips)


def test_incremental_activity_merge_matches_full_recompute(
    awkward, tmp_path, frequent_folds
):
    store = StoredActivity(awkward.spark, str(tmp_path))
    for batch_filter in BATCH_FILTERS:
        events = get_batch_events(awkward, batch_filter)
        businesses = awkward.businesses.filter(batch_filter)
        store.merge(activity.aggregate_activity(events, businesses), batch_filter)
    expected = run_sql(awkward.folder, businesses_sql.ACTIVITY_COUNTS)
    assert_same_rows(store.read().toArrow(), expected)


def test_incremental_profile_merge_matches_full_recompute(
    awkward, tmp_path, frequent_folds
):
    store = StoredProfiles(awkward.spark, str(tmp_path))
    business_facts = profiles.get_latest_business_facts(awkward.businesses)
    mean_stars = mean_business_stars(awkward.businesses)
    batches = [
        awkward.train.filter("stars < 3"),
        awkward.train.filter("stars >= 3"),
        awkward.val,
    ]
    for batch_id, batch in enumerate(batches):
        store.merge(
            profiles.compute_profile_totals(batch, business_facts, mean_stars),
            str(batch_id),
        )
    expected = run_sql(awkward.folder, updates_sql.REFRESHED_PROFILES)
    assert_same_rows(store.read().toArrow(), expected)


def test_incremental_feature_refresh_recovers_from_failed_publish(awkward, tmp_path):
    store = StoredBusinessFeatures(awkward.spark, str(tmp_path))

    def refresh(batch_filter: str) -> bool:
        businesses = awkward.businesses.filter(batch_filter)
        return store.refresh(
            businesses, get_batch_events(awkward, batch_filter), batch_filter
        )

    refresh(BATCH_FILTERS[0])
    before = store.read()
    with stopped_before_publishing():
        refresh(BATCH_FILTERS[1])
    after = store.read()
    assert (after.vocabulary, after.fallbacks) == (before.vocabulary, before.fallbacks)
    assert after.table.inputFiles() == before.table.inputFiles()

    assert [refresh(batch_filter) for batch_filter in BATCH_FILTERS] == [
        False,
        True,
        True,
    ]
    expected = run_sql(awkward.folder, features_sql.BUSINESS_FEATURES)
    assert_same_rows(store.read().table.toArrow(), expected)
