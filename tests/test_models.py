"""Tests for training, persisting and scoring the gradient-boosted model, and related experiments."""

import shutil
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from starcast.features.store import FeatureStore
from starcast.models.boosting import (
    COMPARISON_SETTINGS,
    BoostingSettings,
    RatingModel,
    StoreMismatchError,
)
from starcast.operators.baseline import Baseline
from starcast.operators.joins import PAIR_KEYS
from starcast.plans import (
    collaborative_sql,
    deliveries,
    features_sql,
    models,
    streams,
    users_sql,
)
from starcast.session import run_in_parallel, create_local_dataframe
from starcast.streaming.job import replay
from starcast.streaming.tables import StreamedPredictions
from tests.support import collect_sorted_rows, run_sql

SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=4)
SMALL_COMPARISON_SETTINGS = replace(COMPARISON_SETTINGS, trees=3)


def compute_rmse(predictions, labels) -> float:
    return float(np.sqrt(np.nanmean((predictions - labels) ** 2)))


def assert_valid_predictions(scored_df, dataset):
    """Assert one clipped prediction per test row, consistent per pair, beating a mean baseline."""
    assert collect_sorted_rows(
        scored_df.select(*dataset.test.columns)
    ) == collect_sorted_rows(dataset.test)
    pdf = scored_df.toPandas()
    assert pdf.prediction.between(1, 5).all()
    assert (pdf.groupby(["user_id", "business_id"]).prediction.nunique() == 1).all()
    global_mean = dataset.history.toPandas().stars.mean()
    assert compute_rmse(pdf.prediction, pdf.stars) < 0.9 * compute_rmse(
        global_mean, pdf.stars
    )


@pytest.fixture(scope="module")
def dataset(predictable):
    return predictable


@pytest.fixture(scope="module")
def workspace(dataset):
    return models.build_trained_workspace(dataset, SMALL_BOOSTING_SETTINGS)


def test_default_settings_are_passed_to_regressor(spark):
    regressor = BoostingSettings().regressor()
    assert (
        regressor.getMaxIter(),
        regressor.getStepSize(),
        regressor.getMaxDepth(),
    ) == (500, 0.05, 6)
    assert (regressor.getSubsamplingRate(), regressor.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )


def test_second_tree_corrects_one_tenth_of_residual(spark):
    rows = [
        (1.0 + 2 * a + b, [float(a), float(b)]) for a in (0, 1) for b in (0, 1)
    ] * 30
    train_df = create_local_dataframe(
        spark, rows, "stars double, features array<double>"
    )
    stump_settings = BoostingSettings(
        trees=2, max_depth=1, row_share=1.0, feature_share=1.0
    )
    fitted_df = RatingModel.fit(train_df, "ab", (), stump_settings).with_value(
        train_df, "fitted"
    )
    values = [
        value
        for _, value in collect_sorted_rows(
            fitted_df.select("stars", "fitted").distinct()
        )
    ]
    assert values == pytest.approx([1.45, 1.55, 3.45, 3.55])


def test_training_stops_early_when_validation_error_plateaus(spark):
    noise = np.random.default_rng(0).random((400, 2)).tolist()
    train_df = create_local_dataframe(
        spark, [(y, [x]) for x, y in noise], "stars double, features array<double>"
    )
    settings = BoostingSettings(
        trees=30, max_depth=3, min_leaf_rows=1, stopping_share=0.3
    )
    assert RatingModel.fit(train_df, "x", (), settings).trees.getNumTrees < 30


def test_production_model_meets_rmse_thresholds(large_sample):
    spark = large_sample.spark
    folder = large_sample.folder
    fitted_df, scored_df = run_in_parallel(
        spark,
        lambda: models.train_rating_model(spark, folder),
        lambda: deliveries.predict_ratings_from_folder(spark, folder),
    )
    assert collect_sorted_rows(fitted_df.drop("fitted")) == collect_sorted_rows(
        large_sample.history
    )
    pdf = (
        Baseline.fit(large_sample.users, large_sample.businesses)
        .predict(fitted_df)
        .toPandas()
    )
    assert compute_rmse(pdf.fitted, pdf.stars) < 0.85 * pdf.stars.std()
    assert compute_rmse(pdf.fitted, pdf.stars) < compute_rmse(pdf.prediction, pdf.stars)

    test_df = (
        deliveries.read_ratings_csv(spark, folder).where("fold = 'test'").drop("fold")
    )
    assert collect_sorted_rows(scored_df.drop("prediction")) == collect_sorted_rows(
        test_df
    )
    pdf = scored_df.toPandas()
    assert compute_rmse(pdf.prediction, pdf.stars) < 0.95 * pdf.stars.std()


@pytest.mark.parametrize(
    "query",
    [models.score_test_pairs, models.resume_rating_job, streams.stream_score_pairs],
    ids=lambda query: query.__name__,
)
def test_predictions_are_valid_on_held_out_ratings(query, dataset):
    assert_valid_predictions(query(dataset.spark, dataset.folder), dataset)


def test_predictions_are_valid_on_sample_dataset(sample):
    assert_valid_predictions(
        models.score_test_pairs(sample.spark, sample.folder), sample
    )


def test_leave_one_out_trial_changes_only_training_profiles(awkward):
    report = models.leave_one_out_trial(
        awkward.spark, awkward.folder, SMALL_BOOSTING_SETTINGS
    ).toPandas()
    included, left_out = report.sort_values("variant").itertuples()

    def run_sql_on_train(sql: str) -> pd.DataFrame:
        train_only_sql = (
            f"WITH ratings_val AS (FROM ratings_train LIMIT 0) FROM ({sql})"
        )
        return run_sql(awkward.folder, train_only_sql).to_pandas()

    features = run_sql_on_train(features_sql.TRAINING_FEATURES)
    loo_profiles = features[PAIR_KEYS].merge(
        run_sql_on_train(users_sql.LEAVE_ONE_OUT_PROFILES), "left"
    )
    has_account = features.user_id.isin(awkward.users.toPandas().user_id)
    loo_stars = loo_profiles.profile_stars.where(has_account, features.profile_stars)
    for variant, stars in ((included, features.profile_stars), (left_out, loo_stars)):
        assert variant.train_gap == pytest.approx(
            (stars - features.business_stars).abs().mean()
        )
    assert left_out.val_gap == included.val_gap
    assert (included.val_change, left_out.val_change) == (
        0,
        left_out.val_rmse - included.val_rmse,
    )


def test_scoring_rejects_mismatched_feature_order_or_vocabulary(dataset, workspace):
    store, model = workspace.load()
    reordered_users = replace(
        store.users, fallbacks=dict(reversed(store.users.fallbacks.items()))
    )
    reordered_businesses = replace(
        store.businesses, vocabulary=dict.fromkeys(store.vocabulary[::-1], 1)
    )
    with pytest.raises(StoreMismatchError, match="feature order"):
        model.score(FeatureStore(reordered_users, store.businesses), dataset.test)
    with pytest.raises(StoreMismatchError, match="vocabulary"):
        model.score(FeatureStore(store.users, reordered_businesses), dataset.test)


def test_empty_test_set_yields_no_predictions(bare):
    scored_df = deliveries.predict_ratings_from_folder(
        bare.spark, bare.folder, SMALL_BOOSTING_SETTINGS
    )
    assert scored_df.count() == 0


def test_prediction_depends_only_on_user_business_pair(dataset, workspace, scale_out):
    store, model = workspace.load()
    all_predictions = set(
        collect_sorted_rows(model.score(store, dataset.test).drop("stars"))
    )
    subset_predictions = collect_sorted_rows(
        model.score(store, dataset.test.drop("stars").where("line_no % 7 = 0"))
    )
    assert subset_predictions
    assert all_predictions.issuperset(subset_predictions)


def test_streaming_predictions_match_batch(dataset, workspace, tmp_path):
    store, model = workspace.load()
    job = StreamedPredictions(workspace, str(tmp_path))
    replay(dataset, job, portions=2)
    job.append(dataset.test, batch_id=1)
    assert collect_sorted_rows(job.read()) == collect_sorted_rows(
        model.score(store, dataset.test)
    )


def test_ranking_metrics_use_liked_businesses_as_ground_truth(
    spark, large_sample, tmp_path
):
    folder = large_sample.folder
    report = models.evaluate_recommendations(
        spark, folder, SMALL_BOOSTING_SETTINGS, str(tmp_path)
    ).collect()
    mean_stars = large_sample.test.toPandas().groupby(PAIR_KEYS).stars.mean()
    relevant_pairs = set(mean_stars.index[mean_stars >= 4]) - set(
        collect_sorted_rows(large_sample.history.select(*PAIR_KEYS))
    )
    relevant_counts = Counter(user_id for user_id, _ in relevant_pairs)
    local_candidates = (
        run_sql(folder, collaborative_sql.LOCAL_CANDIDATES)
        .to_pandas()
        .query("place <= 30")
    )

    for name, recommendations in (
        ("local", local_candidates),
        ("model", pd.read_parquet(tmp_path / "recommended")),
    ):
        all_hits = [
            row
            for row in recommendations.itertuples()
            if (row.user_id, row.business_id) in relevant_pairs
        ]
        for k, row in enumerate(report, start=1):
            gains = 1 / np.log2(np.arange(2, k + 2))
            hits_at_k = [
                (relevant_counts[hit.user_id], gains[hit.place - 1])
                for hit in all_hits
                if hit.place <= k
            ]
            recall = sum(1 / n for n, _ in hits_at_k) / len(relevant_counts)
            ndcg = sum(gain / gains[:n].sum() for n, gain in hits_at_k) / len(
                relevant_counts
            )
            metrics = [row[f"{name}_{metric}"] for metric in ("hits", "recall", "ndcg")]
            assert metrics == pytest.approx([len(hits_at_k), recall, ndcg])
            assert name == "model" or row[:3] == (
                k,
                len(relevant_counts),
                len(all_hits),
            )
    assert len(report) == 10
    assert report[-1].local_hits > 0


def test_evaluation_covers_every_fold(dataset):
    metrics_df = models.evaluate_rating_model(dataset.spark, dataset.folder)
    report = metrics_df.toPandas().set_index("fold")
    train_mean = dataset.train.toPandas().stars.mean()
    for fold, row in report.iterrows():
        stars = getattr(dataset, fold).toPandas().stars.dropna()
        assert row.n_rated == len(stars) == row.filter(regex=r"n_\d").sum()
        assert row.mean_rmse == pytest.approx(compute_rmse(train_mean, stars))
        assert row.rmse < 0.9 * row.mean_rmse
    assert sorted(report.index) == ["test", "train", "val"]


def test_published_averages_are_the_most_important_features(dataset):
    rows = (
        models.feature_importances(dataset.spark, dataset.folder)
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in rows] == list(range(1, 55))
    assert {rows[0].feature, rows[1].feature} == {"user_stars", "business_stars"}


def test_each_collaborative_feature_is_compared_to_content_model(dataset):
    report = models.collaborative_feature_trial(
        dataset.spark, dataset.folder
    ).toPandas()
    report = report.set_index("variant")
    assert dict(report.n_features) == {
        "content": 54,
        "item_cf": 55,
        "factors": 55,
        "user_bias": 55,
    }
    assert set(zip(report.n_train, report.n_val)) == {
        (dataset.train.count(), dataset.val.count())
    }
    assert np.allclose(report.val_change, report.val_rmse - report.val_rmse["content"])
    assert report.train_rmse.nunique() == 4
