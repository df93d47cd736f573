"""Training examples, partitioned so that each training task holds a bounded number of rows.

Feature vectors repeat, so they compress on disk to about a tenth of their cached size. Spark's
default size-based input splits would therefore assign millions of rows to a single task.
"""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame

from starcast.session import session_settings
from starcast.storage.scratch import create_scratch_folder

ROWS_PER_TASK = 400_000

# Spark ML has less startup overhead per pass than Python tasks, so it is faster up to this cache size.
UNPACKED_BYTES = 128 * 2**20
_BYTES_PER_ROW, _BYTES_PER_FEATURE = 150, 4


def write_examples(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet files of at most `ROWS_PER_TASK` rows each."""
    path = f"{create_scratch_folder(df.sparkSession, 'examples')}/table"
    df.write.option("maxRecordsPerFile", ROWS_PER_TASK).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_partition_size(examples: DataFrame) -> AbstractContextManager:
    """Return a context that limits each task to one file, unless all `examples` fit in one task."""
    if examples.count() <= ROWS_PER_TASK:
        return nullcontext()
    spark = examples.sparkSession
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return session_settings(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    )


def should_pack(df: DataFrame, n_features: int) -> bool:
    """Return whether Spark ML's estimated cache size for `df` exceeds `UNPACKED_BYTES`."""
    return (
        df.count() * (_BYTES_PER_ROW + n_features * _BYTES_PER_FEATURE) > UNPACKED_BYTES
    )
