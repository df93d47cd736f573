"""Error reports for scored rows, which hold actual `stars` and any predictor's `prediction`."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
)

from starcast.functions.metrics import (
    ERROR_BINS,
    error_bin_counts,
    prediction_error,
    rmse,
)
from starcast.operators.baseline import Baseline
from starcast.session import create_local_dataframe

# Accuracy for `percentile_approx`; the relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def with_abs_error(scored: DataFrame) -> DataFrame:
    """Add `abs_error`, which is null for an unrated row."""
    return scored.withColumn("abs_error", F.abs(prediction_error()))


def summarize_errors(scored: DataFrame) -> DataFrame:
    """Return a single row with `n_rated`, `rmse` and the count for each error bin."""
    error = prediction_error()
    metrics = (count(error).alias("n_rated"), rmse(error).alias("rmse"))
    return scored.agg(*metrics, *error_bin_counts(error))


def compute_error_histogram(scored: DataFrame) -> DataFrame:
    """Return one row per error bin, including empty bins."""
    bins = [
        struct(
            lit(bin_no).alias("bin_no"),
            lit(label).alias("bin_label"),
            col(name).alias("n_rows"),
        )
        for bin_no, (name, label) in enumerate(ERROR_BINS.items())
    ]
    return summarize_errors(scored).select(inline(array(*bins)))


def aggregate_by_fold(
    df: DataFrame, folds: Sequence[str], *metrics: Column
) -> DataFrame:
    """Compute `n_rated` and `metrics` for each fold, with zero counts for empty folds."""
    fold_metrics = df.groupBy("fold").agg(count("stars").alias("n_rated"), *metrics)
    folds_df = create_local_dataframe(df.sparkSession, zip(folds), "fold string")
    count_cols = [name for name, dtype in fold_metrics.dtypes if dtype == "bigint"]
    return folds_df.join(fold_metrics, "fold", "left").fillna(0, count_cols)


def compare_predictors(
    df: DataFrame, folds: Sequence[str], predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute the RMSE of each predictor on each fold in a single pass."""
    rmse_cols = (
        rmse(pred - col("stars")).alias(name) for name, pred in predictors.items()
    )
    return (
        aggregate_by_fold(df, folds, *rmse_cols)
        .unpivot(["fold", "n_rated"], list(predictors), "predictor", "rmse")
        .select("fold", "predictor", "n_rated", "rmse")
    )


def compute_cold_start_errors(
    baseline: Baseline, history: DataFrame, pairs: DataFrame, rival: str | None = None
) -> DataFrame:
    """Compute baseline errors by user and business status: 'unknown', 'new' or 'seen'.

    If `rival` names another prediction column, report its errors instead and add `baseline_rmse`.
    """

    def with_status(df: DataFrame, side: str) -> DataFrame:
        seen = (
            history.select(f"{side}_id")
            .distinct()
            .withColumn(f"{side}_status", lit("seen"))
        )
        return df.join(seen, f"{side}_id", "left").fillna({f"{side}_status": "new"})

    users = with_status(baseline.users, "user")
    businesses = with_status(baseline.businesses, "business")
    status_cols = ["user_status", "business_status"]
    scored = replace(baseline, users=users, businesses=businesses).explain(pairs)
    error = prediction_error(rival or "prediction")
    return (
        scored.fillna("unknown", status_cols)
        .groupBy(*status_cols)
        .agg(
            count("*").alias("n_rows"),
            count("stars").alias("n_rated"),
            rmse(error).alias("rmse"),
            avg(error).alias("mean_error"),
            *([rmse(prediction_error()).alias("baseline_rmse")] if rival else []),
        )
    )


def compute_errors_by_segment(scored: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute RMSE and mean absolute error for each business `dimension` and `segment`.

    Errors are pre-aggregated per business so that the segment join does not fan out the ratings.
    """
    error = prediction_error()
    per_business = scored.filter(col("stars").isNotNull()).groupBy("business_id")
    totals = per_business.agg(
        count("*").alias("n"),
        F.sum(F.pow(error, 2)).alias("squared"),
        F.sum(F.abs(error)).alias("absolute"),
    )
    return (
        totals.join(segments, "business_id")
        .groupBy("dimension", "segment")
        .agg(
            F.sum("n").alias("n_rated"),
            sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
            (F.sum("absolute") / F.sum("n")).alias("mae"),
        )
    )


def estimate_error_quantiles(
    scored: DataFrame, key: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate absolute error percentiles for each value of `key` using a mergeable sketch."""
    quantiles = [pct / 100 for pct in percentiles]
    sketch = percentile_approx(F.abs(prediction_error()), quantiles, QUANTILE_ACCURACY)
    rated = scored.filter(col("stars").isNotNull())
    groups = rated.groupBy(key).agg(
        count("*").alias("n_rated"), sketch.alias("estimates")
    )
    return groups.select(
        "*", posexplode("estimates").alias("index", "estimate")
    ).select(
        key, lit(list(percentiles))[col("index")].alias("pct"), "n_rated", "estimate"
    )
