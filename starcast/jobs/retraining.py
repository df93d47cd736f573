"""Champion/challenger retraining: retrain on each delivery and promote only if RMSE improves."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from starcast.features.store import FeatureStore
from starcast.functions.metrics import prediction_error, rmse
from starcast.jobs.scoring import Workspace
from starcast.models.boosting import BoostingSettings
from starcast.operators.baseline import Baseline
from starcast.session import run_in_parallel
from starcast.sources.dataset import Dataset, ConcatenatedDataset
from starcast.sources.delivery import Delivery, LoadedDelivery, load_delivery
from starcast.storage.versions import VersionedFolder


@dataclass(frozen=True)
class ModelVersionInfo:
    """A model version's training data statistics and its metrics on the full holdout set."""

    n_history: int
    business_mean: float
    user_mean: float
    n_rated: int
    n_unknown: int
    rmse: float | None
    serving: bool = False


class ModelRegistry:
    """Stores all ingested deliveries and model versions, and tracks the serving version.

    Each version is a complete workspace. A single manifest records both the delivery and the
    serving version, so store and model switch atomically and an interrupted run has no effect.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, root)

    def exists(self) -> bool:
        return self._folder.is_published()

    def serving(self) -> Workspace:
        """Return the serving workspace, which can score without the original inputs."""
        return self._workspace(self._folder.manifest()["serving"])

    def deliveries(self) -> dict[str, LoadedDelivery]:
        """Return the typed tables and rejected lines of each delivery, oldest first."""
        ingested = self._folder.latest().manifest.get("deliveries", {})
        paths = {
            name: self._folder.path_of(entry["tables"])
            for name, entry in ingested.items()
        }
        return {name: LoadedDelivery(self._spark, path) for name, path in paths.items()}

    def take_in(
        self,
        base: Dataset,
        delivery: Delivery,
        delivery_id: str,
        settings: BoostingSettings,
    ) -> dict[str, ModelVersionInfo]:
        """Train on `base` and all deliveries, and compare that 'new' version with the 'old' one.

        The first call also trains the old version on `base` alone. Replaying a delivery is a
        no-op that returns the recorded result. On a tie, the old version keeps serving.
        """
        if not self.exists():
            initial_manifest = {"base": base.fingerprint(), "deliveries": {}}
            initial_manifest["serving"] = self._train([base], settings)
            self._folder.publish(initial_manifest, self._folder.latest())
        if self._folder.manifest()["base"] != base.fingerprint():
            raise ValueError(f"{self._folder.root} was started from other input files")
        if delivery_id not in self.deliveries():
            self._challenge(base, delivery, delivery_id, settings)
        comparison = self._folder.manifest()["deliveries"][delivery_id]["standings"]
        return {
            version: ModelVersionInfo(**metrics)
            for version, metrics in comparison.items()
        }

    def _challenge(
        self,
        base: Dataset,
        delivery: Delivery,
        delivery_id: str,
        settings: BoostingSettings,
    ) -> None:
        snapshot = self._folder.latest()
        tables_dir = self._folder.new_name("delivery")
        loaded = load_delivery(delivery, self._folder.path_of(tables_dir))
        parts = [base, *self.deliveries().values(), loaded]
        holdout = (
            ConcatenatedDataset(*parts).test.drop("line_no").dropna(subset="stars")
        )
        champion = snapshot.manifest["serving"]
        challenger = self._train(parts, settings)
        old, new = run_in_parallel(
            self._spark,
            lambda: self._measure(champion, parts, holdout),
            lambda: self._measure(challenger, parts, holdout),
        )
        should_promote = new.rmse is not None and new.rmse < old.rmse
        comparison = {
            "old": asdict(replace(old, serving=not should_promote)),
            "new": asdict(replace(new, serving=should_promote)),
        }
        entry = {"tables": tables_dir, "version": challenger, "standings": comparison}
        changes = {
            "serving": challenger if should_promote else champion,
            "deliveries": snapshot.manifest["deliveries"] | {delivery_id: entry},
        }
        self._folder.publish(snapshot.manifest | changes, snapshot)

    def _workspace(self, version: dict) -> Workspace:
        return Workspace(self._spark, self._folder.path_of(version["name"]))

    def _train(self, parts: list[Dataset], settings: BoostingSettings) -> dict:
        version = {"name": self._folder.new_name("version"), "parts": len(parts)}
        dataset = ConcatenatedDataset(*parts)
        self._workspace(version).train(
            FeatureStore.fit(dataset), dataset.history, settings
        )
        return version

    def _measure(
        self, version: dict, parts: list[Dataset], holdout: DataFrame
    ) -> ModelVersionInfo:
        dataset = ConcatenatedDataset(*parts[: version["parts"]])
        store, model = self._workspace(version).load()
        baseline = Baseline.fit(dataset.users, dataset.businesses)
        is_known = (col("user_known") & col("business_known")).alias("known")
        scored = model.score(
            store, baseline.explain(holdout).select(*holdout.columns, is_known)
        )
        metrics = scored.agg(
            count("*"), count_if(~col("known")), rmse(prediction_error())
        )
        means = baseline.business_mean, baseline.user_mean
        return ModelVersionInfo(dataset.history.count(), *means, *metrics.first())
