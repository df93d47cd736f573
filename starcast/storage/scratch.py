"""Scratch storage in the cluster's shared checkpoint folder.

Data written here survives executor loss and is deleted when the application exits.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starcast.storage.files import Location


def resolve_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which Spark ML is made to use as well.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _create_temp_folder(spark, tempfile.gettempdir(), "checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return _create_temp_folder(spark, resolve_checkpoint_root(spark), label)


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = Location(spark, f"{parent}/starcast-{label}-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    return str(folder)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike a checkpoint, the result has size statistics and supports column pruning.
    """
    return write_table(df, f"{create_scratch_folder(df.sparkSession, label)}/table")


class WorkingTables:
    """Context manager for materialized intermediate tables, such as solver iterations.

    On exit, it deletes all of its tables except those passed to `keep`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, Location] = {}

    def __enter__(self) -> "WorkingTables":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def write(self, df: DataFrame, label: str) -> DataFrame:
        folder = create_scratch_folder(self._spark, label)
        table = write_table(df, f"{folder}/table")
        self._folders[table] = Location(self._spark, folder)
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table until the application exits."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame | None) -> None:
        """Delete tables that are no longer needed, ignoring any not managed by this instance."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove_temporary_folder()
