"""Utilities for distributing this package to the executors."""

import gc
import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import starcast
from starcast.storage.files import Location
from starcast.storage.scratch import create_scratch_folder


@cache
def ship_library(context: SparkContext) -> None:
    """Make this package importable on executors. Skip archives, which Spark already distributes."""
    package_dir = Path(starcast.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    spark = SparkSession.active()
    target = (
        Location(spark, create_scratch_folder(spark, "library"))
        / "starcast-library.zip"
    )
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.uri)


@cache
def settle_worker() -> None:
    """Exclude the worker's loaded modules from garbage collection. Call from within a task.

    Spark triggers a collection after every task, which can take longer than a short task itself.
    """
    gc.collect()
    gc.freeze()
