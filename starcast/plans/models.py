"""Queries that train, apply and evaluate the gradient-boosted rating model.

Queries that persist a model write it and its feature store to `save_to`, so that
`Workspace(spark, save_to)` can be used for scoring. The default is a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.features.store import FeatureStore
from starcast.features.wide import fit_wide_store
from starcast.jobs.resumable import Milestone, RatingJob
from starcast.jobs.scoring import Workspace, explain, recommend, score_pairs
from starcast.models import experiments
from starcast.models.boosting import (
    COMPARISON_SETTINGS,
    QUICK_SETTINGS,
    BoostingSettings,
    train_and_score,
)
from starcast.models.collaborative import try_signals
from starcast.operators import errors, ranking
from starcast.operators.baseline import Baseline
from starcast.operators.shortlist import local_shortlists
from starcast.session import run_in_parallel, create_local_dataframe
from starcast.sources.dataset import Dataset
from starcast.storage.scratch import materialize, create_scratch_folder

SHORTLIST_LENGTH = 30
NUM_RECOMMENDATIONS = 10
MAX_DEPTH_GRID = (4, 6, 8)
LEARNING_RATE_GRID = (0.1, 0.3)


def _workspace(spark: SparkSession, save_to: str | None) -> Workspace:
    return Workspace(spark, save_to or create_scratch_folder(spark, "workspace"))


def build_trained_workspace(
    dataset: Dataset,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
    fit_store=FeatureStore.fit,
) -> Workspace:
    """Build a workspace with a saved feature store and a model trained on the rating history."""
    workspace = _workspace(dataset.spark, save_to)
    workspace.train(fit_store(dataset), dataset.history, settings)
    return workspace


def train_rating_model(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = BoostingSettings(),
    save_to: str | None = None,
) -> DataFrame:
    """Train and save the production model, and return each rating with its raw prediction."""
    dataset = Dataset(spark, folder)
    workspace = _workspace(spark, save_to)
    store = FeatureStore.fit(dataset).save(workspace.store_path)
    model, scored_df = train_and_score(store, dataset.history, settings)
    model.save(spark, workspace.model_path)
    return scored_df


def score_test_pairs(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Score test pairs with a saved model and feature store, and write predictions and errors."""
    dataset = Dataset(spark, folder)
    workspace = build_trained_workspace(dataset, settings, save_to)
    return score_pairs(workspace, dataset.test, f"{workspace.folder}/scored").rows


def explain_predictions(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Decompose each test prediction into a base value and per-feature contributions."""
    dataset = Dataset(spark, folder)
    return explain(
        build_trained_workspace(dataset, settings, save_to), dataset.test.drop("stars")
    )


def evaluate_rating_model(
    spark: SparkSession, folder: str, settings: BoostingSettings = QUICK_SETTINGS
) -> DataFrame:
    """Compute RMSE and error bins on the training fold and the two held-out folds."""
    return experiments.evaluate(Dataset(spark, folder), settings)


def model_cold_start_errors(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Compare model and baseline test errors for new and unknown users and businesses."""
    dataset = Dataset(spark, folder)
    store, model = build_trained_workspace(dataset, settings, save_to).load()
    scored_df = model.score(store, dataset.test).withColumnRenamed(
        "prediction", "model"
    )
    baseline = Baseline.fit(dataset.users, dataset.businesses)
    scored_df = materialize(scored_df, "scored")
    return errors.compute_cold_start_errors(
        baseline, dataset.history, scored_df, rival="model"
    )


def resume_rating_job(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Return predictions from a job restarted after saving the store and before publishing."""
    job_folder = save_to or create_scratch_folder(spark, "job")
    for milestone in (
        Milestone.STORE_SAVED,
        Milestone.PREDICTIONS_DRAFTED,
        Milestone.PREDICTIONS_PUBLISHED,
    ):
        job = RatingJob(Dataset(spark, folder), Workspace(spark, job_folder), settings)
        job.run(until=milestone)
    return job.predictions()


def wide_model_predictions(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Score test pairs with a model trained on the wide feature set, and log and save its RMSE."""
    dataset = Dataset(spark, folder)
    workspace = build_trained_workspace(dataset, settings, save_to, fit_wide_store)
    result = score_pairs(workspace, dataset.test, f"{workspace.folder}/scored")
    return result.rows.drop("abs_error")


def _build_shortlists_and_recommendations(
    dataset: Dataset, settings: BoostingSettings, save_to: str | None
) -> tuple[DataFrame, DataFrame]:
    def build_shortlists() -> DataFrame:
        candidates_df = local_shortlists(
            dataset.history, dataset.businesses, SHORTLIST_LENGTH
        )
        return materialize(candidates_df, "shortlists")

    workspace, shortlists_df = run_in_parallel(
        dataset.spark,
        lambda: build_trained_workspace(dataset, settings, save_to),
        build_shortlists,
    )
    output_path = f"{workspace.folder}/recommended"
    return shortlists_df, recommend(
        workspace, shortlists_df, output_path, NUM_RECOMMENDATIONS
    )


def recommend_by_model(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Rank 30 unrated businesses in each user's home city by prediction and return the top 10."""
    return _build_shortlists_and_recommendations(
        Dataset(spark, folder), settings, save_to
    )[1]


def evaluate_recommendations(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Evaluate the local and model rankings against the businesses users liked in the test set."""
    dataset = Dataset(spark, folder)
    shortlists_df, reranked_df = _build_shortlists_and_recommendations(
        dataset, settings, save_to
    )
    likes_df = ranking.new_likes(dataset.test, dataset.history)
    rankings = {"local": shortlists_df, "model": reranked_df}
    return ranking.ranking_quality(
        likes_df, shortlists_df, rankings, NUM_RECOMMENDATIONS
    )


def tune_rating_model(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = QUICK_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Grid-search tree depth and learning rate, save the best model and return RMSE per trial."""
    holdout = experiments.Holdout.of(Dataset(spark, folder))
    trials = experiments.tune(holdout, settings, MAX_DEPTH_GRID, LEARNING_RATE_GRID)
    _workspace(spark, save_to).save(holdout.store, trials[0].model)
    sizes = holdout.train.count(), holdout.val.count()
    rows = [
        (
            m.settings.max_depth,
            m.settings.learning_rate,
            *sizes,
            m.training_rmse,
            rmse,
            rank == 0,
        )
        for rank, (m, rmse) in enumerate(trials)
    ]
    return create_local_dataframe(
        spark,
        sorted(rows),
        "max_depth int, learning_rate double, n_train bigint, n_val bigint, "
        "train_rmse double, val_rmse double, best boolean",
    )


def model_learning_curve(
    spark: SparkSession, folder: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Compute unclipped training and validation RMSE after each tree, to tune the tree count."""
    holdout = experiments.Holdout.of(Dataset(spark, folder))
    model = holdout.trial(settings).model
    curves = zip(
        model.rmse_by_size(holdout.train), model.rmse_by_size(holdout.val), strict=True
    )
    rows = [(n_trees, *rmse_pair) for n_trees, rmse_pair in enumerate(curves, start=1)]
    return create_local_dataframe(
        spark, rows, "n_trees int, train_rmse double, val_rmse double"
    )


def backward_feature_elimination(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = COMPARISON_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Report validation RMSE at each backward elimination step and save the selected model."""
    holdout = experiments.Holdout.of(Dataset(spark, folder))
    steps, selected_step = experiments.eliminate_features(holdout, settings)
    _workspace(spark, save_to).save(holdout.store, selected_step.model)
    rows = []
    for index, step in enumerate(steps):
        features = sorted(step.model.feature_names)
        rows.append(
            (
                index,
                len(features),
                ",".join(features),
                step.val_rmse,
                step is selected_step,
            )
        )
    return create_local_dataframe(
        spark,
        rows,
        "step_no int, n_features int, kept string, val_rmse double, chosen boolean",
    )


def wide_feature_selection(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = COMPARISON_SETTINGS,
    save_to: str | None = None,
) -> DataFrame:
    """Run backward elimination on the wide feature set and report each feature's last step."""
    holdout = experiments.Holdout.of(Dataset(spark, folder), fit_store=fit_wide_store)
    steps, selected_step = experiments.eliminate_features(holdout, settings)
    _workspace(spark, save_to).save(holdout.store, selected_step.model)
    selected_features = set(selected_step.model.feature_names)
    last_step_by_feature = {
        name: (name, index, len(model.feature_names), rmse, name in selected_features)
        for index, (model, rmse) in enumerate(steps)
        for name in model.feature_names
    }
    schema = (
        "feature string, last_step int, n_features int, val_rmse double, chosen boolean"
    )
    return create_local_dataframe(spark, last_step_by_feature.values(), schema)


def feature_importances(
    spark: SparkSession, folder: str, settings: BoostingSettings = QUICK_SETTINGS
) -> DataFrame:
    """Rank features by permutation importance, measured as the increase in validation RMSE."""
    holdout = experiments.Holdout.of(Dataset(spark, folder))
    model, base_rmse = holdout.trial(settings)
    importances = experiments.permutation_importances(model, holdout.val)
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, base_rmse, importances[name], rank)
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, base_rmse double, rmse_rise double, place int"
    )


def collaborative_feature_trial(
    spark: SparkSession, folder: str, settings: BoostingSettings = COMPARISON_SETTINGS
) -> DataFrame:
    """Compare validation RMSE with item-based CF, latent factors or user bias as a 55th feature."""
    dataset = Dataset(spark, folder)
    trials = try_signals(dataset, settings)
    sizes = (dataset.train.count(), dataset.val.count())
    base_rmse = trials["content"].val_rmse
    rows = [
        (
            variant,
            len(model.feature_names),
            *sizes,
            model.training_rmse,
            rmse,
            rmse - base_rmse,
        )
        for variant, (model, rmse) in trials.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "variant string, n_features int, n_train bigint, n_val bigint, "
        "train_rmse double, val_rmse double, val_change double",
    )


def leave_one_out_trial(
    spark: SparkSession, folder: str, settings: BoostingSettings = QUICK_SETTINGS
) -> DataFrame:
    """Measure the change in validation RMSE when training profiles exclude the rated business."""
    dataset = Dataset(spark, folder)
    trials = experiments.compare_profiles(dataset, settings)
    sizes = (dataset.train.count(), dataset.val.count())
    rows = []
    for variant, ((model, rmse), *gaps) in zip(
        ("included", "left_out"), trials, strict=True
    ):
        metrics = model.training_rmse, rmse, rmse - trials[0].trial.val_rmse
        rows.append((variant, *sizes, *gaps, *metrics))
    return create_local_dataframe(
        spark,
        rows,
        "variant string, n_train bigint, n_val bigint, train_gap double, val_gap double, "
        "train_rmse double, val_rmse double, val_change double",
    )
