"""Read a folder of typed Parquet tables with explicit schemas."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, expr, lit, xxhash64

from starcast.operators import activity
from starcast.session import create_local_dataframe
from starcast.storage.files import Location
from starcast.storage.outputs import resolve_output_path

FOLDS = ("train", "val", "test")

_RATING_SCHEMA = "user_id string, business_id string, stars double"
_LINE_SCHEMA = "line_no bigint, file_name string, raw_line string"

# The columns that the library reads; a table may have more. `line_no` records the source order.
SCHEMAS = {
    "ratings_train": _RATING_SCHEMA,
    "ratings_val": _RATING_SCHEMA,
    "ratings_test": f"line_no bigint, {_RATING_SCHEMA}",
    "businesses": (
        "line_no bigint, business_id string, city string, state_code string, latitude double, "
        "longitude double, stars double, review_count bigint, is_open int, "
        "attributes map<string, string>, categories string"
    ),
    "user_accounts": (
        "line_no bigint, user_id string, average_stars double, review_count bigint, "
        "member_since string, fans bigint"
    ),
    "checkins": "line_no bigint, business_id string, slots map<string, bigint>",
    "photos": "business_id string",
    "tips": "business_id string, tipped_at timestamp_ntz",
    "csv_lines": _LINE_SCHEMA,
    "json_lines": _LINE_SCHEMA,
}

# The input tables for features, models and predictions.
RECORD_TABLES = tuple(
    name for name, schema in SCHEMAS.items() if schema != _LINE_SCHEMA
)


class Dataset:
    """Lazily loaded tables stored at `<folder>/<name>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path_of(self, table: str) -> str:
        return f"{self._root}/{table}.parquet"

    @cached_property
    def _root(self) -> str:
        return resolve_output_path(self.spark, self.folder)

    def fingerprint(self) -> str:
        """Fingerprint the `RECORD_TABLES` files for change detection, reading only metadata."""
        paths = [self.path_of(table) for table in RECORD_TABLES]
        existing_paths = [path for path in paths if Location(self.spark, path).exists()]
        files = self.spark.read.load(
            existing_paths, "binaryFile", recursiveFileLookup=True
        )
        checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files.agg(
            concat_ws(":", count("*"), F.sum("length"), F.hex(checksum))
        ).first()[0]

    def table(self, name: str) -> DataFrame:
        """Read a table. Only the validation ratings are optional; they are empty if missing."""
        if (
            name == "ratings_val"
            and not Location(self.spark, self.path_of(name)).exists()
        ):
            return create_local_dataframe(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path_of(name))

    @cached_property
    def train(self) -> DataFrame:
        return self.table("ratings_train")

    @cached_property
    def val(self) -> DataFrame:
        return self.table("ratings_val")

    @cached_property
    def test(self) -> DataFrame:
        """The user-business pairs to score; `stars` is null where the actual rating is unknown."""
        return self.table("ratings_test")

    @cached_property
    def history(self) -> DataFrame:
        """All training and validation ratings, including duplicates."""
        return self.train.unionByName(self.val)

    def folds(self, *fold_names: str) -> DataFrame:
        """Union the ratings of the given `FOLDS`, adding a `fold` column."""
        fold_dfs = (
            getattr(self, name).select(
                lit(name).alias("fold"), "user_id", "business_id", "stars"
            )
            for name in fold_names
        )
        return reduce(DataFrame.unionByName, fold_dfs)

    @cached_property
    def businesses(self) -> DataFrame:
        return self.table("businesses")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("user_accounts")

    @cached_property
    def checkins(self) -> DataFrame:
        return self.table("checkins")

    @cached_property
    def photos(self) -> DataFrame:
        return self.table("photos")

    @cached_property
    def tips(self) -> DataFrame:
        return self.table("tips")

    @cached_property
    def activity_events(self) -> DataFrame:
        """The union of check-ins, photos and tips."""
        return activity.activity_events(self.checkins, self.photos, self.tips)


class ConcatenatedDataset(Dataset):
    """A union of datasets, given oldest first, with `line_no` offset to preserve that order."""

    def __init__(self, *parts: Dataset):
        super().__init__(parts[0].spark, parts[0].folder)
        self._parts = parts

    def fingerprint(self) -> str:
        return ", ".join(part.fingerprint() for part in self._parts)

    def table(self, name: str) -> DataFrame:
        tables = [part.table(name) for part in self._parts]
        if "line_no" in tables[0].columns:
            # Line numbers may use all 64 bits, so shift the dataset index above them.
            tables = [
                table.withColumn("line_no", expr(f"line_no + {index << 64}BD"))
                for index, table in enumerate(tables)
            ]
        return reduce(DataFrame.unionByName, tables)
