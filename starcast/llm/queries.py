"""Queries that run each operator on a full corpus table with production settings.

The corpus folder contains `documents`, `labels`, `pages` and `embeddings` as `<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from starcast.llm.columns import digest, utf8
from starcast.llm.embedding_dedup import cluster_embeddings
from starcast.llm.importance import ImportanceModel, select_target_documents, resample
from starcast.llm.line_dedup import remove_repeated_lines
from starcast.llm.packing import SequencePacker
from starcast.llm.quality_rules import apply_rules
from starcast.llm.sentence_pieces import SentencePieces
from starcast.llm.sharding import assign_shards, stored_size
from starcast.llm.simhash import cluster_by_simhash
from starcast.llm.substring_dedup import remove_repeated_passages
from starcast.llm.tables import working_tables
from starcast.llm.warc.pages import (
    archive_pages,
    read_responses,
    read_revisits,
    resolve_revisits,
)
from starcast.storage.scratch import create_scratch_folder

PACKER = SequencePacker("byte_bpe_50k.json", end_id=1)
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 40


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    documents = read_table(spark, folder, "documents")
    pieces = PACKER.pieces(documents).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return PACKER.place(pieces, PACKER.group_count(documents))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log importance weight and whether it was sampled.

    Documents labelled as good define the target distribution.
    """
    documents = read_table(spark, folder, "documents")
    target = select_target_documents(documents, read_table(spark, folder, "labels"))
    resampled = resample(documents, ImportanceModel.fit(target, documents))
    return resampled.select("doc_id", "log_weight", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        digest("text").alias("digest"),
    )
    with working_tables(spark) as tables:
        metadata = tables.write(metadata, "sizes")
        sharded = assign_shards(
            metadata, SHARDS, col("size"), col("digest"), col("doc_id")
        )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentence_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = SentencePieces(spark, PIECE_MODEL, checked_texts=None).round_trip(
        "text"
    )
    ids = col("coded.ids")
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            size(ids).cast("bigint").alias("n_tokens"),
            sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("bigint").alias("n_dropped"),
        sha2(utf8("text"), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives in `output` or a scratch folder and list the records."""
    archive_path = output or create_scratch_folder(spark, "archive")
    archive_pages(read_table(spark, folder, "pages"), archive_path)
    responses = read_responses(spark, archive_path).select(
        "record_id",
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    pages = resolve_revisits(responses, read_revisits(spark, archive_path))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster representative."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages duplicated from earlier documents; return the text and the removed spans."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    has_repeats = (col("n_removed_words") > 0).alias("has_repeats")
    return cleaned.select("doc_id", has_repeats, "n_removed_words", "removed", "text")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main counts, its verdict and whether it is too short or repetitive."""
    count_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = lit(["n_words", "repeat_word_share"])
    return apply_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(f"verdict.counts.{name}" for name in count_names),
        arrays_overlap("verdict.broken_rules", base_rules).alias("base_failed"),
        "verdict.kept",
        array_join("verdict.broken_rules", ",").alias("broken_rules"),
    )
