"""A versioned folder with atomic multi-table commits.

Tables are written under unique names and stay uncommitted until a numbered manifest lists them. The
manifest is published by a single rename, so readers see either the old version or the new one, and
files from an interrupted run are never read. A folder supports only one writer at a time.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.storage.files import Location


@dataclass(frozen=True)
class Version:
    """A published snapshot. Version 0 has an empty manifest and means nothing is published yet."""

    number: int
    manifest: dict


class VersionedFolder:
    """Parquet tables and other files under `root`, tracked by JSON manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def new_name(self, label: str) -> str:
        """Generate a unique relative path for new data."""
        return f"data/{label}-{uuid.uuid4().hex}"

    def path_of(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_table(self, df: DataFrame, label: str) -> dict:
        """Write an unpublished table and return its manifest entry."""
        name = self.new_name(label)
        df.write.parquet(self.path_of(name))
        return {"name": name, "schema": df.schema.jsonValue()}

    def read_table(self, *entries: dict) -> DataFrame:
        """Read one or more tables with the same schema into a single DataFrame."""
        reader = self.spark.read.schema(StructType.fromJson(entries[0]["schema"]))
        return reader.parquet(*(self.path_of(entry["name"]) for entry in entries))

    def is_published(self) -> bool:
        return self._manifest_file(1).exists()

    def latest(self) -> Version:
        """Return the latest version, or version 0 if none has been published."""
        # Version numbers are contiguous, so an exponential search avoids listing a long history.
        number, stride = 0, 1
        while stride:
            if self._manifest_file(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return Version(
            number, self._manifest_file(number).read_json() if number else {}
        )

    def manifest(self) -> dict:
        """Return the latest manifest, or raise if no version has been published."""
        version = self.latest()
        if not version.number:
            raise FileNotFoundError(f"{self.root} holds no finished version")
        return version.manifest

    def publish(self, manifest: dict, base_version: Version) -> None:
        """Commit `manifest` as the version after `base_version`; fail if that version exists."""
        target = self._manifest_file(base_version.number + 1)
        staging_file = target.parent / f"_{uuid.uuid4().hex}"
        staging_file.write_json(manifest)
        staging_file.move_to(target)

    def unused_data(self) -> list[str]:
        """List the data paths used only by older versions or interrupted runs.

        They are safe to delete while no job is writing here or reading an older version. File age
        alone is not a safe criterion, because the latest version may reference very old data.
        """
        manifest = json.dumps(self.manifest())
        data_dir = Location(self.spark, self.path_of("data"))
        names = (
            [f"data/{name}" for name in data_dir.child_names()]
            if data_dir.exists()
            else []
        )
        return [
            self.path_of(name) for name in names if json.dumps(name) not in manifest
        ]

    def _manifest_file(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{number:010d}.json")
