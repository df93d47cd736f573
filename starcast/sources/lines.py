"""Read text files as ordered lines and tag each line with its parse outcome."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from starcast.session import create_local_dataframe

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# A line number packs the split position (high bits) and the row index in its partition (low bits).
_MAX_SPLITS = 2**30
_MAX_ROWS_PER_PARTITION = 2**33

# Allows over a thousand splits per part file and bounds the broadcast table of part names.
MAX_PARTS = 1_000_000

_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"


class TextFile:
    """A text file, or a directory tree of part files concatenated in path order.

    Paths use natural sort order, so `day=2/part-0` comes before `day=10/part-0`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._scan = spark.read.schema("raw_line string").text(
            path, recursiveFileLookup=True
        )
        paths = (re.sub(_SCHEME_AND_HOST, "", uri) for uri in self._scan.inputFiles())
        self._parts = sorted(paths, key=_natural_sort_key)
        if len(self._parts) > MAX_PARTS:
            raise ValueError(f"{path} has more than {MAX_PARTS} part files")

    def first_line(self) -> str | None:
        """Return the first line, or None if the file is empty."""
        first_splits = self._scan.filter(col("_metadata.file_block_start") == 0)
        for part in self._parts:
            if row := first_splits.filter(_source_file_path() == part).first():
                return row.raw_line
        return None

    def lines(self) -> DataFrame:
        """Return every `raw_line` with a non-consecutive `line_no` that increases in file order.

        The number is derived from the offset of the line's input split, so it needs no extra pass
        to count lines and preserves the order however Spark splits the file.
        """
        splits_per_part = _MAX_SPLITS // max(len(self._parts), 1)
        part_offsets = create_local_dataframe(
            self._scan.sparkSession,
            [(part, index * splits_per_part) for index, part in enumerate(self._parts)],
            "part string, first_place bigint",
        )
        relative_offset = col("_metadata.file_block_start") / col("_metadata.file_size")
        indexed_lines = self._scan.select(
            "raw_line",
            _source_file_path().alias("part"),
            floor(relative_offset * splits_per_part).alias("split"),
            row_index_in_partition().alias("row"),
        )
        line_no = (col("first_place") + col("split")) * _MAX_ROWS_PER_PARTITION + col(
            "row"
        )
        lines_with_offsets = indexed_lines.join(broadcast(part_offsets), "part", "left")
        return lines_with_offsets.select(line_no.alias("line_no"), "raw_line")


def _source_file_path() -> Column:
    return regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")


def _natural_sort_key(path: str) -> tuple:
    segments = unquote(path).split("/")
    return [
        re.sub("[0-9]+", lambda match: match[0].zfill(20), segment)
        for segment in segments
    ], path


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION


def with_parsed(lines: DataFrame, column_name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projection into each filter that uses it, but not a generator.
    """
    return lines.withColumn(column_name, explode(array(expression)))


def with_outcome(lines: DataFrame, should_skip: Column, reason: Column) -> DataFrame:
    """Add each line's `outcome` and, for a rejected line, the `reason`."""
    outcome = (
        when(should_skip, SKIPPED)
        .when(col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    return lines.withColumn("reason", reason).withColumn("outcome", outcome)


def filter_by_outcome(lines: DataFrame, outcome: str) -> DataFrame:
    """Return the lines with the given outcome."""
    return lines.filter(col("outcome") == outcome)
