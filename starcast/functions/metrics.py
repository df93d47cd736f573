"""Prediction error metrics. Null errors, which come from unrated rows, are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, sqrt

# Column name to display label for each one-star-wide bin of the error report.
ERROR_BINS = {
    "n_0_1": ">=0 and <1",
    "n_1_2": ">=1 and <2",
    "n_2_3": ">=2 and <3",
    "n_3_4": ">=3 and <4",
    "n_4_up": ">=4",
}


def prediction_error(prediction_col: str = "prediction") -> Column:
    """Return the prediction minus the actual `stars`."""
    return col(prediction_col) - col("stars")


def rmse(error: Column) -> Column:
    """Return the root mean squared error, or null if there are no non-null errors."""
    return sqrt(avg(F.pow(error, 2)))


def error_bin_counts(error: Column) -> list[Column]:
    """Count absolute errors per `ERROR_BINS` entry. Boundary values fall in the higher bin."""
    bin_index = floor(F.abs(error))
    *bounded_bins, last_bin = ERROR_BINS
    counts = [
        count_if(bin_index == i).alias(name) for i, name in enumerate(bounded_bins)
    ]
    return [*counts, count_if(bin_index >= len(bounded_bins)).alias(last_bin)]
