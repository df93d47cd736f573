"""Read and write web pages as WARC archives with deduplicated payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from starcast.llm.columns import utf8
from starcast.llm.tables import working_tables
from starcast.llm.warc.source import read_warc, write_warc
from starcast.operators.joins import lookup_join

# Below this size, a revisit reference would be no shorter than the payload it replaces.
MIN_REVISIT_BYTES = 100

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, **options
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row, passing `options` to `write_warc`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    ID becomes a response record and the others become revisit records that refer to it.
    Null html is written as an empty payload and a null url is omitted. Rows with a null ID are
    always responses, and duplicate rows produce duplicate records.
    """
    df = pages.select(
        col("page_id").cast("bigint"), "url", utf8("html").alias("payload")
    )
    df = df.withColumn("digest", sha2("payload", 256))
    eligible = df.filter(octet_length("payload") >= min_revisit_bytes).dropna(
        subset="page_id"
    )
    with working_tables(pages.sparkSession) as tables:
        digests = tables.write(eligible.select("page_id", "digest"), "digests")
        id_ranges = digests.groupBy("digest").agg(
            F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id")
        )
        shared = id_ranges.filter(col("original_id") < col("last_id")).drop("last_id")
        matches = lookup_join(
            digests, tables.write(shared, "shared-payloads"), "digest", "inner"
        )
        revisits = matches.filter(col("page_id") != col("original_id")).distinct()
        joined = df.join(revisits.hint("shuffle_hash"), ["page_id", "digest"], "left")
        write_warc(_to_warc_records(joined), path, **options)


def _to_warc_records(pages: DataFrame) -> DataFrame:
    is_revisit = col("original_id").isNotNull()
    headers = create_map(
        lit(_PAGE_ID_FIELD),
        col("page_id").cast("string"),
        lit("WARC-Profile"),
        when(is_revisit, _REVISIT_PROFILE),
    )
    return pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page_id")).alias("record_id"),
        col("url").cast("string").alias("target_uri"),
        when(is_revisit, _record_id(col("original_id"))).alias("refers_to"),
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        headers.alias("headers"),
        concat(lit(_HTTP_HEADERS), octet_length("payload")).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID so that a revisit can reference its response without a lookup."""
    md5_hex = md5(concat_ws(" ", page_id.cast("string"), "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(...).(...)(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the `record_id`, `page_id`, `url` and `payload` of each response record."""
    return _read_records(spark, path, "response", "record_id", "payload")


def read_revisits(spark: SparkSession, path: str) -> DataFrame:
    """Read the `page_id`, `url` and referenced record ID (`refers_to`) of each revisit record."""
    return _read_records(spark, path, "revisit", "refers_to")


def _read_records(
    spark: SparkSession, path: str, record_type: str, *columns: str
) -> DataFrame:
    read_columns = ["record_type", "target_uri", "headers", *columns]
    records = read_warc(
        spark, path, read_columns, where=col("record_type") == record_type
    )
    page_id = col("headers")[_PAGE_ID_FIELD.lower()].try_cast("bigint")
    return records.select(
        page_id.alias("page_id"), col("target_uri").alias("url"), *columns
    )


def resolve_revisits(responses: DataFrame, revisits: DataFrame) -> DataFrame:
    """Join revisits to their responses and return all pages, tagged with their `record_type`.

    For a revisit, `refers_to` is the `page_id` of its response, and the content columns (the
    payload or anything derived from it) are copied from that response. These columns are null if
    the response is missing.
    """
    content_columns = responses.drop("record_id", "page_id", "url").columns
    with working_tables(responses.sparkSession) as tables:
        responses = tables.keep(tables.write(responses, "responses"))
        revisits = revisits.withColumnRenamed("refers_to", "record_id")
        revisits = tables.keep(tables.write(revisits, "revisits"))
    revisited = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals = revisited.dropDuplicates(["record_id"]).select(
        "record_id", col("page_id").alias("refers_to"), *content_columns
    )
    resolved = lookup_join(revisits, originals, "record_id").withColumn(
        "record_type", lit("revisit")
    )
    response_pages = responses.withColumn("record_type", lit("response"))
    return response_pages.unionByName(resolved, allowMissingColumns=True).drop(
        "record_id"
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived pages, resolving revisits to their full `payload`."""
    return resolve_revisits(read_responses(spark, path), read_revisits(spark, path))
