"""Audit a delivery against the expected files and JSON keys before training on it.

The report has one row per file, with an empty `key_name`, and one per top-level key in the accepted
lines of the expected JSON files. `status` is 'unread' if no feature uses the entry, 'missing' if it
is expected but has no lines, and 'read' otherwise. A missing file does not abort the audit.
"""

import logging
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, json_object_keys, lit, when

from starcast.session import create_local_dataframe
from starcast.sources.dataset import Dataset
from starcast.sources.delivery import (
    MISSING_FILE_WARNING,
    MISSING_KEY_WARNING,
    TABLE_BY_FILE,
    UNREAD_FILE_WARNING,
    Delivery,
)
from starcast.sources.lines import ACCEPTED, filter_by_outcome
from starcast.sources.records_json import parse_record_lines
from starcast.storage.files import Location
from starcast.storage.scratch import materialize

_ENTRY_COLUMNS = ["kind", "file_name", "key_name"]
_ENTRY_SCHEMA = "kind string, file_name string, key_name string"

_log = logging.getLogger(__name__)


def audit_folder(delivery: Delivery) -> DataFrame:
    """Audit every file in a delivery folder. A file's `kind` is its extension."""
    spark = delivery.spark
    files = [(name, Location(spark, delivery.path_of(name))) for name in TABLE_BY_FILE]
    for file in delivery.unread_files():
        files.append((str(file) if file.name in TABLE_BY_FILE else file.name, file))
    # Add a null placeholder line per file so that empty files also appear in the report.
    placeholders = [(_get_file_extension(name), name, None) for name, _ in files]
    line_dfs = [
        create_local_dataframe(
            spark, placeholders, "kind string, file_name string, raw_line string"
        )
    ]
    for name, file in files:
        if file.exists():
            lines = spark.read.text(str(file), recursiveFileLookup=True)
            line_dfs.append(
                lines.select(lit(_get_file_extension(name)), lit(name), "value")
            )
    return _build_audit_report(reduce(DataFrame.union, line_dfs), delivery)


def audit_archive(dataset: Dataset) -> DataFrame:
    """Audit every file in a dataset's archived delivery."""
    line_dfs = (
        dataset.table(f"{kind}_lines").select(
            lit(kind).alias("kind"), "file_name", "raw_line"
        )
        for kind in ("csv", "json")
    )
    return _build_audit_report(
        DataFrame.unionByName(*line_dfs), Delivery(dataset.spark, dataset.folder)
    )


def _get_file_extension(file_name: str) -> str:
    return PurePosixPath(file_name).suffix.removeprefix(".")


def _build_audit_report(lines: DataFrame, delivery: Delivery) -> DataFrame:
    expected_rows = [(_get_file_extension(name), name, "") for name in TABLE_BY_FILE]
    occurrences = lines.select(
        "kind", "file_name", lit("").alias("key_name"), "raw_line"
    )
    for name, fields in delivery.json_fields.items():
        expected_rows += [("key", name, key) for key in delivery.expected_keys(name)]
        file_lines = lines.filter((col("kind") == "json") & (col("file_name") == name))
        accepted = filter_by_outcome(parse_record_lines(file_lines, fields), ACCEPTED)
        keys = explode(json_object_keys("raw_line"))
        occurrences = occurrences.union(
            accepted.select(lit("key"), "file_name", keys, lit(""))
        )

    line_counts = occurrences.groupBy(*_ENTRY_COLUMNS).agg(
        count("raw_line").alias("n_lines")
    )
    expected = create_local_dataframe(
        delivery.spark, expected_rows, _ENTRY_SCHEMA
    ).withColumn("wanted", lit(True))
    status = when(col("wanted").isNull(), "unread").when(col("n_lines") == 0, "missing")
    report = line_counts.join(expected, _ENTRY_COLUMNS, "full").fillna({"n_lines": 0})
    report = report.select(
        *_ENTRY_COLUMNS, "n_lines", status.otherwise("read").alias("status")
    )
    _log_audit_warnings(report := materialize(report, "audit"))
    return report


def _log_audit_warnings(report: DataFrame) -> None:
    findings = report.filter(
        "status = 'missing' OR (status = 'unread' AND kind <> 'key')"
    )
    for kind, file_name, key_name, _, status in findings.toLocalIterator():
        if kind == "key":
            _log.warning(MISSING_KEY_WARNING, file_name, key_name)
        else:
            _log.warning(
                UNREAD_FILE_WARNING if status == "unread" else MISSING_FILE_WARNING,
                file_name,
            )
