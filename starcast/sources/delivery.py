"""Ingest a delivery, a folder of raw CSV and JSON files, into typed tables."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StructType

from starcast.session import run_in_parallel, create_local_dataframe
from starcast.sources import records_json
from starcast.sources.dataset import SCHEMAS, Dataset
from starcast.sources.lines import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    TextFile,
    filter_by_outcome,
)
from starcast.sources.ratings_csv import FOLD_BY_FILE, TEST_FILE, parse_rating_lines
from starcast.storage.files import Location
from starcast.storage.outputs import replacing_output

# Maps each delivery file to its target table.
TABLE_BY_FILE = {
    "train.csv": "ratings_train",
    "val.csv": "ratings_val",
    "test.csv": "ratings_test",
    "business.json": "businesses",
    "user.json": "user_accounts",
    "checkin.json": "checkins",
    "photo.json": "photos",
    "tip.json": "tips",
}
OPTIONAL_FILE = "val.csv"

# Warnings for data quality issues that would degrade a model without failing the job.
UNREAD_FILE_WARNING = "%s is in the folder but is not read"
MISSING_FILE_WARNING = "%s is missing or has no lines"
MISSING_KEY_WARNING = "no record of %s has the key %s"

_QUARANTINE_SCHEMA = "raw_line string, reason string, file_name string"
_REPORT_SCHEMA = "file_name string, n_lines bigint, n_skipped bigint, n_rejected bigint, n_loaded bigint"

_log = logging.getLogger(__name__)


class Delivery:
    """The raw input files in `folder`, as listed in `TABLE_BY_FILE`.

    `paths` overrides the location of individual files, and `sign_up_key` is the JSON key of
    the sign-up date in user records.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Mapping[str, str] | None = None,
        sign_up_key: str = "member_since",
    ):
        self.spark = spark
        self._folder = folder
        self._paths = dict(paths or {})
        self.json_fields = {
            "business.json": records_json.BUSINESS_FIELDS,
            "user.json": records_json.user_fields(sign_up_key),
            "checkin.json": records_json.CHECKIN_FIELDS,
            "photo.json": records_json.PHOTO_FIELDS,
            "tip.json": records_json.TIP_FIELDS,
        }

    def path_of(self, name: str) -> str:
        return self._paths.get(name, f"{self._folder}/{name}")

    def expected_keys(self, name: str) -> list[str]:
        """Return the keys of a JSON file that the features depend on."""
        return [field.key for field in self.json_fields.get(name, ()) if field.expected]

    def unread_files(self) -> list[Location]:
        """List the non-hidden entries in the folder that are not used as input."""
        input_uris = {
            Location(self.spark, self.path_of(name)).uri for name in TABLE_BY_FILE
        }
        folder = Location(self.spark, self._folder)
        file_names = folder.child_names() if folder.exists() else []
        files = (
            folder / name for name in file_names if not name.startswith((".", "_"))
        )
        return [file for file in files if file.uri not in input_uris]

    def lines(self, name: str) -> DataFrame:
        """Parse a file and return every line with its outcome and typed columns.

        A missing validation file is treated as empty, unless its path was given explicitly. Any
        other missing file raises `FileNotFoundError`.
        """
        path = self.path_of(name)
        if Location(self.spark, path).exists():
            file = TextFile(self.spark, path)
            if name not in FOLD_BY_FILE:
                return records_json.parse_record_lines(
                    file.lines(), self.json_fields[name]
                )
            lines, header = file.lines(), file.first_line()
        elif name == OPTIONAL_FILE and name not in self._paths:
            lines = create_local_dataframe(
                self.spark, [], "line_no bigint, raw_line string"
            )
            header = None
        else:
            raise FileNotFoundError(f"the delivery lacks {path}")
        return parse_rating_lines(lines, lit(header), lit(name == TEST_FILE))

    def accepted(self, name: str) -> DataFrame:
        """Return a file's accepted lines, projected to the columns of its target table."""
        return filter_by_outcome(self.lines(name), ACCEPTED).select(
            *_get_table_columns(name)
        )

    def lines_by_file(self, *file_names: str) -> dict[str, DataFrame]:
        """Return the parsed lines of the given files (default: all), keyed by file name."""
        file_names = file_names or tuple(TABLE_BY_FILE)
        line_dfs = run_in_parallel(
            self.spark, *(partial(self.lines, name) for name in file_names)
        )
        return dict(zip(file_names, line_dfs, strict=True))

    def rejected(self) -> DataFrame:
        """Return the rejected lines of all files, with the rejection reason."""
        rejected_dfs = (
            filter_by_outcome(lines, REJECTED).select(
                lit(name).alias("file_name"), "raw_line", "reason"
            )
            for name, lines in self.lines_by_file().items()
        )
        return reduce(DataFrame.unionByName, rejected_dfs)


class LoadedDelivery(Dataset):
    """The typed tables of a loaded delivery, plus its quarantine table and load report."""

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their source file and rejection reason."""
        lines = self.spark.read.schema(_QUARANTINE_SCHEMA).parquet(
            self.path_of("quarantine")
        )
        return lines.select("file_name", "raw_line", "reason")

    def report(self) -> DataFrame:
        """Return the total, skipped, rejected and loaded line counts per file."""
        rows = Location(self.spark, f"{self.folder}/report.json").read_json()
        return create_local_dataframe(
            self.spark, (row.values() for row in rows), _REPORT_SCHEMA
        )


def load_delivery(delivery: Delivery, folder: str, *file_names: str) -> LoadedDelivery:
    """Load the given files (default: all) into `folder`, overwriting any previous load.

    Each file is read and parsed in a single pass that writes its table, quarantines rejected lines
    and counts the outcomes. Warnings are logged for empty files, expected keys absent from every
    record and, when no file names are given, unexpected files in the delivery folder.
    """
    for file in () if file_names else delivery.unread_files():
        _log.warning(UNREAD_FILE_WARNING, file.name)
    spark = delivery.spark
    lines_by_file = delivery.lines_by_file(*file_names)
    with replacing_output(spark, folder) as staging_path:
        target = Dataset(spark, staging_path)
        Location(spark, target.path_of("quarantine")).make_folder()
        load_actions = (
            partial(_load_file, name, lines, delivery.expected_keys(name), target)
            for name, lines in lines_by_file.items()
        )
        report = run_in_parallel(spark, *load_actions)
        Location(spark, f"{staging_path}/report.json").write_json(report)

    loaded = LoadedDelivery(spark, folder)
    if n_rejected := sum(counts["n_rejected"] for counts in report):
        _log.warning(
            "%d rejected lines are in %s", n_rejected, loaded.path_of("quarantine")
        )
    return loaded


def _load_file(name: str, lines: DataFrame, keys: list[str], target: Dataset) -> dict:
    """Write lines partitioned by outcome, then move the partitions to the table and quarantine."""
    outcome = col("outcome")
    observation = Observation()
    observed_lines = lines.observe(
        observation,
        count("*").alias("n_lines"),
        count_if(outcome == SKIPPED).alias("n_skipped"),
        count_if(outcome == REJECTED).alias("n_rejected"),
        count_if(outcome == ACCEPTED).alias("n_loaded"),
        *(
            count_if((outcome == ACCEPTED) & col("given")[key]).alias(key)
            for key in keys
        ),
    )
    rejected_line = when(outcome == REJECTED, col("raw_line")).alias("raw_line")
    staging_folder = Location(target.spark, f"{target.folder}/_parsing/{name}")
    records = observed_lines.filter(outcome != SKIPPED)
    records = records.select(
        *_get_table_columns(name), rejected_line, "reason", "outcome"
    )
    records.write.partitionBy("outcome").parquet(str(staging_folder))

    destinations = {
        ACCEPTED: target.path_of(TABLE_BY_FILE[name]),
        REJECTED: f"{target.path_of('quarantine')}/file_name={name}",
    }
    for partition_value, path in destinations.items():
        partition_folder = staging_folder / f"outcome={partition_value}"
        partition_folder.make_folder()
        partition_folder.move_to(Location(target.spark, path))

    counts = dict(observation.get)
    if not counts["n_lines"]:
        _log.warning(MISSING_FILE_WARNING, name)
    for key in keys:
        if not counts.pop(key):
            _log.warning(MISSING_KEY_WARNING, name, key)
    return {"file_name": name, **counts}


def _get_table_columns(name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[TABLE_BY_FILE[name]]).names
