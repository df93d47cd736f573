"""Cross-document line deduplication for boilerplate such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from starcast.llm.arrays import WHITE_SPACE
from starcast.llm.columns import digest, let
from starcast.llm.tables import (
    TEXT_KEY,
    select_keyed_texts,
    join_on_text_key,
    working_tables,
)
from starcast.operators.joins import lookup_join


def remove_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove duplicate lines, adding `n_lines` (the original count) and `dropped_lines`.

    Text is split on line feeds and lines are compared by `line_key`. A line is dropped if its key
    has at least `min_length` characters and appears in at least `min_documents` documents. With
    `keep_first`, the document with the smallest id keeps its copies. Duplicates confined to one
    document are kept. A null or empty text counts as one empty line and is left unchanged.

    Finding duplicates shuffles only hashes and positions; each text moves once, for reassembly.
    """
    lines = select_keyed_texts(documents).select(
        *TEXT_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    eligible = lines.withColumn("line", _strip_whitespace(col("line"))).filter(
        length("line") >= min_length
    )
    with working_tables(documents.sparkSession) as tables:
        hashed = tables.write(
            eligible.withColumn("line", digest(line_key(col("line")))), "lines"
        )
        line_stats = hashed.groupBy("line").agg(
            count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("first_id"),
        )
        frequent = line_stats.filter(col("n_documents") >= min_documents).drop(
            "n_documents"
        )
        duplicates = lookup_join(
            hashed, tables.write(frequent, "common-lines"), "line", "inner"
        )
        if keep_first:
            duplicates = duplicates.filter(col("doc_id") != col("first_id"))
        to_drop = duplicates.groupBy(*TEXT_KEY).agg(
            collect_set("position").alias("dropped_lines")
        )
        to_drop = tables.keep(tables.write(to_drop, "dropped-lines"))
    return _reassemble_text(join_on_text_key(documents, to_drop, "dropped_lines"))


def line_key(line: Column) -> Column:
    """Normalize a line by trimming whitespace and lowercasing ASCII letters."""
    # `lower` is much faster, but would also change non-ASCII letters, so use it on ASCII only.
    is_ascii = octet_length(line) == length(line)
    lowered = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return _strip_whitespace(when(is_ascii, lower(line)).otherwise(lowered))


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE.decode()))


def _reassemble_text(documents: DataFrame) -> DataFrame:
    dropped = col("dropped_lines")

    def join_remaining_lines(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    deduplicated_text = let(split("text", "\n"), join_remaining_lines)
    n_line_feeds = octet_length("text") - octet_length(replace("text", lit("\n")))
    return documents.withColumns(
        {
            "text": when(dropped.isNull(), col("text")).otherwise(deduplicated_text),
            "n_lines": coalesce(n_line_feeds, lit(0)).cast("bigint") + 1,
            "dropped_lines": sort_array(coalesce(dropped, array())),
        }
    )
