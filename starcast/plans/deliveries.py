"""Queries on raw files, read from a folder restored from the dataset's archived delivery."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.features.store import FeatureStore
from starcast.functions.attributes import slot_total
from starcast.jobs.folder import predict_folder
from starcast.jobs.scoring import Workspace
from starcast.models.boosting import BoostingSettings
from starcast.operators.baseline import Baseline
from starcast.operators.businesses import listings
from starcast.operators.users import parse_accounts
from starcast.session import run_in_parallel
from starcast.sources.archive import restore_delivery_to_scratch, load_archived_delivery
from starcast.sources.audit import audit_archive
from starcast.sources.dataset import Dataset
from starcast.sources.predictions_csv import read_predictions, write_predictions
from starcast.sources.ratings_csv import FOLD_BY_FILE
from starcast.storage.outputs import write_output
from starcast.storage.scratch import materialize, create_scratch_folder


def predict_ratings_from_folder(
    spark: SparkSession,
    folder: str,
    settings: BoostingSettings = BoostingSettings(),
    save_to: str | None = None,
) -> DataFrame:
    """Run the full pipeline on raw files and return each accepted test row with its prediction."""
    workspace = Workspace(spark, save_to or create_scratch_folder(spark, "workspace"))
    delivery = restore_delivery_to_scratch(Dataset(spark, folder))
    scored_df, _ = predict_folder(
        delivery, workspace, f"{workspace.folder}/predictions", settings
    )
    return scored_df.select("user_id", "business_id", "stars", "prediction")


def folder_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the feature table for the test file using only the raw files."""
    loaded = load_archived_delivery(Dataset(spark, folder))
    features_df = (
        FeatureStore.fit(loaded)
        .materialized()
        .with_features(loaded.test.drop("line_no"))
    )
    return write_output(
        features_df, f"{create_scratch_folder(spark, 'scoring')}/features"
    )


def load_dataset_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files into typed tables and return a line count reconciliation for each file."""
    return load_archived_delivery(Dataset(spark, folder)).report()


def audit_dataset_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the delivered files and JSON keys, warning about each unread or missing one."""
    return audit_archive(Dataset(spark, folder))


def read_ratings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted ratings from the three CSV files, tagged with their fold."""
    delivery = restore_delivery_to_scratch(Dataset(spark, folder), *FOLD_BY_FILE)

    def read_fold(file_name: str) -> DataFrame:
        fold_col = lit(FOLD_BY_FILE[file_name]).alias("fold")
        return delivery.accepted(file_name).select(
            fold_col, "user_id", "business_id", "stars"
        )

    fold_dfs = run_in_parallel(
        spark, *(partial(read_fold, name) for name in FOLD_BY_FILE)
    )
    return reduce(DataFrame.unionByName, fold_dfs)


def read_business_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted business records, distinguishing missing keys from explicit nulls."""
    delivery = restore_delivery_to_scratch(Dataset(spark, folder), "business.json")
    return listings(delivery.accepted("business.json")).drop("line_no")


def read_user_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted user records and parse their sign-up dates."""
    delivery = restore_delivery_to_scratch(Dataset(spark, folder), "user.json")
    return parse_accounts(delivery.accepted("user.json")).drop("line_no")


def read_activity_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted check-in, photo and tip records, each with its activity count."""
    amounts = {"checkin": slot_total(col("slots")), "photo": lit(1), "tip": lit(1)}
    delivery = restore_delivery_to_scratch(
        Dataset(spark, folder), *(f"{kind}.json" for kind in amounts)
    )
    activity_dfs = (
        delivery.accepted(f"{kind}.json").select(
            lit(kind).alias("kind"),
            "business_id",
            amount.cast("bigint").alias("amount"),
        )
        for kind, amount in amounts.items()
    )
    return reduce(DataFrame.unionByName, activity_dfs)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected lines and their reasons to quarantine so they can be fixed upstream."""
    rejected_df = restore_delivery_to_scratch(Dataset(spark, folder)).rejected()
    return write_output(
        rejected_df, f"{create_scratch_folder(spark, 'quarantine')}/lines"
    )


def write_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write baseline predictions to CSV in test-file order and read them back with row numbers."""
    dataset = Dataset(spark, folder)
    scored_df = Baseline.fit(dataset.users, dataset.businesses).predict(dataset.test)
    path = f"{create_scratch_folder(spark, 'csv')}/predictions"
    write_predictions(materialize(scored_df, "scored"), path)
    return read_predictions(spark, path)
