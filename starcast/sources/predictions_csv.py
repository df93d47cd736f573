"""Read and write predictions as CSV, preserving the row order of the test file."""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from starcast.session import create_local_dataframe, get_shuffle_partitions
from starcast.storage.outputs import resolve_output_path, replacing_output

_SCHEMA = "user_id string, business_id string, prediction double"

# Use RFC 4180 quoting and preserve whitespace around IDs.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark pads part numbers to five digits, so names sort in row order only up to this many files.
_MAX_PARTS = 100_000


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write predictions sorted by `line_no` to a folder of CSV files, overwriting existing output.

    The output is range-partitioned: each file holds a header and one range of rows, so reading
    the files in name order gives the global row order.
    """
    spark = predictions.sparkSession
    partition_args = [_MAX_PARTS] if get_shuffle_partitions(spark) > _MAX_PARTS else []
    ordered = predictions.repartitionByRange(
        *partition_args, "line_no"
    ).sortWithinPartitions("line_no")
    with replacing_output(spark, path) as staging_path:
        ordered.select("user_id", "business_id", "prediction").write.csv(
            staging_path, **_CSV_OPTIONS
        )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions and add `row_no`, the one-based position in the output.

    `row_no` is the row number within its file (written by one task) plus earlier files' row counts.
    """
    rows = spark.read.csv(
        resolve_output_path(spark, path), _SCHEMA, multiLine=True, **_CSV_OPTIONS
    ).select(
        "*",
        col("_metadata.file_name").alias("part"),
        monotonically_increasing_id().alias("at"),
    )
    # Collects one row per file, so at most `_MAX_PARTS` rows reach the driver.
    row_counts = dict(sorted(rows.groupBy("part").count().collect()))
    offsets = zip(
        row_counts, itertools.accumulate(row_counts.values(), initial=0), strict=False
    )
    row_number = F.row_number().over(Window.partitionBy("part").orderBy("at"))
    return (
        rows.join(
            create_local_dataframe(spark, offsets, "part string, earlier bigint"),
            "part",
        )
        .select(
            (col("earlier") + row_number).alias("row_no"),
            "user_id",
            "business_id",
            "prediction",
        )
        .fillna("", ["user_id", "business_id"])
    )
