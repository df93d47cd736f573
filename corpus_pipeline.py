"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
Every stage except the last preserves its input columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from starcast.llm.importance import ImportanceModel, select_target_documents, resample
from starcast.llm.line_dedup import remove_repeated_lines
from starcast.llm.queries import PACKER, read_table
from starcast.llm.simhash import drop_near_duplicates
from starcast.llm.substring_dedup import remove_repeated_passages
from starcast.llm.tables import working_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, using documents labelled good as the target distribution."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = ImportanceModel.fit(select_target_documents(corpus, labels), docs)
    return _apply_operator(docs, lambda df: resample(df, model).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it."""
    return _apply_operator(docs, remove_repeated_lines, recount=True)


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return _apply_operator(docs, drop_near_duplicates)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left empty as a result."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        return remove_repeated_passages(df).filter("n_removed_words = 0 OR text <> ''")

    return _apply_operator(docs, deduplicate_passages, recount=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a training sequence and offset."""
    return PACKER.pack(docs).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_similar_documents),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as tables:
        for name, stage in STAGES:
            docs, previous_docs = tables.write(stage(spark, docs, sf_dir), name), docs
            tables.release(previous_docs)
        return tables.keep(docs)


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], recount: bool = False
) -> DataFrame:
    """Apply a text operator, nesting passthrough columns in a struct to avoid name collisions."""
    passthrough_cols = [col(f"`{name}`") for name in docs.drop("text").columns]
    result = operator(
        docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))
    )
    updated_cols = {"text": col("text")}
    if recount:
        updated_cols["n_chars"] = length("text").cast("bigint")
    return result.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )
