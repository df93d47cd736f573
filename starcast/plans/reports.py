"""Queries that report on baseline prediction errors and input data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, avg, col, lit, when

from starcast.functions.categories import matched_categories, trimmed_names
from starcast.operators import audits, categories, errors, segments
from starcast.operators.baseline import Baseline
from starcast.operators.businesses import UNKNOWN_CITY, get_latest_businesses
from starcast.sources.dataset import FOLDS, Dataset

ERROR_PERCENTILES = (50, 90, 99)


def _baseline(dataset: Dataset, *business_columns: str) -> Baseline:
    return Baseline.fit(dataset.users, dataset.businesses, *business_columns)


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and clipped test predictions and their errors, using only published averages."""
    dataset = Dataset(spark, folder)
    scored_df = _baseline(dataset).explain(dataset.test)
    return errors.with_abs_error(
        scored_df.select(*dataset.test.columns, "raw_prediction", "prediction")
    )


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE of five simple predictors on the training, validation and test ratings."""
    dataset = Dataset(spark, folder)
    predictors = {
        "mean": lit(dataset.train.agg(avg("stars")).first()[0]),
        "user": col("user_stars"),
        "business": col("business_stars"),
        "sum_raw": col("raw_prediction"),
        "sum_clipped": col("prediction"),
    }
    scored_df = _baseline(dataset).explain(dataset.folds(*FOLDS))
    return errors.compare_predictors(scored_df, FOLDS, predictors)


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count baseline predictions by absolute error, in one-star bins."""
    dataset = Dataset(spark, folder)
    return errors.compute_error_histogram(_baseline(dataset).predict(dataset.test))


def cold_start_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Report test pair counts and baseline errors by user and business cold-start status."""
    dataset = Dataset(spark, folder)
    return errors.compute_cold_start_errors(
        _baseline(dataset), dataset.history, dataset.test
    )


def errors_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline errors by city, price range and vocabulary category."""
    dataset = Dataset(spark, folder)
    vocabulary = categories.fit_vocabulary(dataset.businesses)
    segments_df = segments.explode_business_segments(
        get_latest_businesses(dataset.businesses, "city", "price_range", "categories"),
        {
            "city": array("city"),
            "price": array("price_range"),
            "category": matched_categories(col("categories"), vocabulary),
        },
    )
    return errors.compute_errors_by_segment(
        _baseline(dataset).predict(dataset.test), segments_df
    )


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of the baseline error for each city."""
    dataset = Dataset(spark, folder)
    city_col = when(col("business_known"), col("city")).otherwise(UNKNOWN_CITY)
    scored_df = (
        _baseline(dataset, "city").explain(dataset.test).withColumn("city", city_col)
    )
    return errors.estimate_error_quantiles(scored_df, "city", ERROR_PERCENTILES)


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct raters per city, per category and overall."""
    dataset = Dataset(spark, folder)
    segments_df = segments.explode_business_segments(
        get_latest_businesses(dataset.businesses, "city", "categories"),
        {
            "city": array("city"),
            "category": array_distinct(trimmed_names(col("categories"))),
            "all": lit(["all"]),
        },
    )
    return segments.estimate_distinct_raters(dataset.history, segments_df)


def approx_dominant_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters that dominate training: businesses with at least 0.1% of ratings."""
    return segments.find_dominant_businesses(Dataset(spark, folder).history)


def fold_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit leakage by counting validation and test ratings whose pair is in the training data."""
    return audits.fold_overlap(Dataset(spark, folder).folds(*FOLDS))


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit every table for null, duplicate, orphaned and skewed keys."""
    dataset = Dataset(spark, folder)
    rating_tables = [f"ratings_{fold}" for fold in FOLDS]

    def audit(key: str, dim_table: str, *other_tables: str) -> DataFrame:
        tables = {
            name: dataset.table(name)
            for name in (*rating_tables, dim_table, *other_tables)
        }
        return audits.audit_key(tables, key, dim_table)

    return audit("user_id", "user_accounts").unionByName(
        audit("business_id", "businesses", "checkins", "photos", "tips")
    )


def defaulted_fields_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing or invalid field values that make a feature fall back to its default."""
    dataset = Dataset(spark, folder)
    return audits.audit_business_fields(dataset.businesses).unionByName(
        audits.audit_account_fields(dataset.users)
    )
