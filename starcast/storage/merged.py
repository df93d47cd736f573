"""A merge-on-read table that applies each batch exactly once.

Every table merges rows with an associative function, such as summing counts or keeping the latest
record. Each batch is therefore written as a separate layer and the function is applied at read
time, so merge cost depends on batch size rather than table size. Layers at the same compaction
level are periodically compacted, which keeps the layer count logarithmic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.storage.versions import VersionedFolder

LAYERS_PER_FOLD = 8


class MergedTable:
    """A merge-on-read table at `root` whose rows are reduced by `combine`.

    Each merged row gets a `batch_no` column, starting at 1. `combine` must accept its own
    output together with additional rows, and return the same columns as its input.
    """

    def __init__(
        self, spark: SparkSession, root: str, combine: Callable[[DataFrame], DataFrame]
    ):
        self.root = root
        self._folder = VersionedFolder(spark, root)
        self._combine = combine

    def merge(self, df: DataFrame, source: str, batch_id: int = 0) -> bool:
        """Merge a batch idempotently, returning False if it was already applied.

        A batch load is identified by `source` alone; a stream also passes an increasing `batch_id`.
        The rows and the record of the applied batch are committed atomically.
        """
        version = self._folder.latest()
        applied = version.manifest.get("applied", {})
        if applied.get(source, -1) >= batch_id:
            return False
        batch_df = df.withColumn("batch_no", lit(version.number + 1))
        layers = self._folded(
            [*version.manifest.get("layers", []), self._layer(batch_df, 0)]
        )
        self._folder.publish(
            {"layers": layers, "applied": applied | {source: batch_id}}, version
        )
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        return self._combine(self.uncombined())

    def uncombined(self) -> DataFrame:
        """Return the rows of all layers, for metrics that do not need `combine` applied."""
        return self._folder.read_table(*self._folder.manifest()["layers"])

    def last_batch_no(self) -> int:
        return self._folder.latest().number

    def _layer(self, df: DataFrame, folds: int) -> dict:
        return self._folder.write_table(df, "layer") | {"folds": folds}

    def _folded(self, layers: list[dict]) -> list[dict]:
        older = layers[:-LAYERS_PER_FOLD]
        recent = layers[-LAYERS_PER_FOLD:]
        if len(recent) < LAYERS_PER_FOLD or recent[0]["folds"] != recent[-1]["folds"]:
            return layers
        compacted_df = self._combine(self._folder.read_table(*recent))
        return self._folded([*older, self._layer(compacted_df, recent[0]["folds"] + 1)])
