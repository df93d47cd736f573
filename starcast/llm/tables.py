"""Helpers for creating narrow intermediate tables and joining them back to the documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from starcast.session import eager_shuffle_cleanup, session_settings
from starcast.storage.scratch import WorkingTables

# Join key for positional results. Includes the text hash, as rows sharing an id may differ in text.
TEXT_KEY = ["doc_id", "text_hash"]

# Executors hold several off-heap copies of each batch sent to Python, and retain that memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**21)}


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[WorkingTables]:
    """Provide scratch tables for one operator's intermediate results.

    Materialised tables survive executor loss, so their shuffle files are cleaned up immediately.
    Arrow batches sent to Python are limited to a few megabytes, regardless of text length.
    """
    with (
        eager_shuffle_cleanup(spark),
        session_settings(spark, _SMALL_BATCH_CONF),
        WorkingTables(spark) as tables,
    ):
        yield tables


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `TEXT_KEY` columns and `text` from rows with a non-null id and text."""
    non_null = documents.filter(col("doc_id").isNotNull() & col("text").isNotNull())
    return non_null.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )


def join_on_text_key(
    documents: DataFrame, results: DataFrame, column: str
) -> DataFrame:
    """Left join `column` from `results`, which has one row per `TEXT_KEY`; null if unmatched.

    Uses a shuffle hash join with `results` as the build side, so the texts are never sorted.
    """
    left = documents.drop(column).alias("document")
    right = results.alias("finding").hint("shuffle_hash")
    same_id = col("document.doc_id") == col("finding.doc_id")
    same_text = xxhash64("document.text") == col("finding.text_hash")
    return left.join(right, same_id & same_text, "left").select(
        "document.*", f"finding.{column}"
    )
