"""Staged writes that publish an output folder only once it is complete."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starcast.storage.files import Location

_MARKER_FILE = "_STARCAST_OUTPUT"


def resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return the path of the last complete output, even after an interrupted overwrite."""
    target = Location(spark, path)
    return (
        path
        if target.exists() or not _get_backup_location(target).exists()
        else str(_get_backup_location(target))
    )


def _get_backup_location(target: Location) -> Location:
    return target.parent / f"{target.name}.being-replaced"


def _recover_interrupted_overwrite(target: Location) -> None:
    """Restore a leftover backup, or archive it if the target has already been replaced."""
    if (backup := _get_backup_location(target)).exists():
        archive = target.parent / f"_{target.name}.before-{uuid.uuid4().hex}"
        backup.move_to(archive if target.exists() else target)


def validate_output_path(spark: SparkSession, path: str) -> None:
    """Raise if `path` contains anything but a previous output, so long jobs can fail fast.

    Any backup left by an interrupted overwrite is recovered first.
    """
    _recover_interrupted_overwrite(target := Location(spark, path))
    if target.exists() and not (
        target.is_empty_folder() or (target / _MARKER_FILE).exists()
    ):
        raise FileExistsError(f"{path} exists and is not an earlier output")


@contextmanager
def replacing_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` if the block succeeds.

    Nothing is deleted: the previous output is archived alongside as `_<name>.before-<run>`.
    """
    validate_output_path(spark, path)
    target = Location(spark, path)
    run_id = uuid.uuid4().hex
    staging_dir = target.parent / f"{target.name}.unfinished-{run_id}"
    yield str(staging_dir)
    (staging_dir / _MARKER_FILE).write_json({"run": run_id})
    if target.exists():
        target.move_to(_get_backup_location(target))
    staging_dir.move_to(target)
    _recover_interrupted_overwrite(target)


def write_output(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, replacing any previous output, and read it back."""
    with replacing_output(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
