"""Restore deliveries archived in a dataset's `csv_lines` and `json_lines` tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, min_by, when

from starcast.session import run_in_parallel
from starcast.sources.dataset import Dataset
from starcast.sources.delivery import (
    TABLE_BY_FILE,
    Delivery,
    LoadedDelivery,
    load_delivery,
)
from starcast.sources.lines import row_index_in_partition
from starcast.sources.ratings_csv import FOLD_BY_FILE
from starcast.storage.scratch import create_scratch_folder


def restore_delivery(dataset: Dataset, folder: str, *file_names: str) -> Delivery:
    """Restore the given files (default: all) to `folder`, each as ordered part files."""

    def restore_file(name: str) -> None:
        archive = dataset.table("csv_lines" if name in FOLD_BY_FILE else "json_lines")
        lines = archive.filter(col("file_name") == name).orderBy("line_no")
        lines.select(_escape_leading_bom(col("raw_line"))).write.text(
            f"{folder}/{name}"
        )

    run_in_parallel(
        dataset.spark,
        *(partial(restore_file, name) for name in file_names or TABLE_BY_FILE),
    )
    return Delivery(dataset.spark, folder)


def _escape_leading_bom(line: Column) -> Column:
    """Duplicate a byte order mark at the start of a part file, since Spark's reader strips one."""
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    has_leading_bom = (row_index_in_partition() == 0) & line.startswith(bom)
    return when(has_leading_bom, concat(lit(bom), line)).otherwise(line)


def restore_delivery_to_scratch(dataset: Dataset, *file_names: str) -> Delivery:
    """Restore the given files (default: all) to a scratch folder."""
    return restore_delivery(
        dataset, create_scratch_folder(dataset.spark, "delivery"), *file_names
    )


def load_archived_delivery(dataset: Dataset, *file_names: str) -> LoadedDelivery:
    """Restore, validate and load the given files (default: all) into a scratch folder."""
    folder = f"{create_scratch_folder(dataset.spark, 'loaded')}/tables"
    return load_delivery(
        restore_delivery_to_scratch(dataset, *file_names), folder, *file_names
    )


def get_archived_headers(csv_lines: DataFrame) -> dict[str, str]:
    """Return the header line of each non-empty rating file, keyed by file name."""
    rating_lines = csv_lines.filter(col("file_name").isin(*FOLD_BY_FILE))
    return dict(
        rating_lines.groupBy("file_name").agg(min_by("raw_line", "line_no")).collect()
    )
