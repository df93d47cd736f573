"""Resumable job for feature generation, training and scoring."""

from collections.abc import Iterator
from enum import Enum, auto

from pyspark.sql import DataFrame

from starcast.features.store import FeatureStore
from starcast.jobs.scoring import Workspace
from starcast.models.boosting import BoostingSettings, train_model
from starcast.sources.dataset import Dataset
from starcast.storage.versions import VersionedFolder


class Milestone(Enum):
    """Job milestones in execution order. A resumed run skips those of completed stages."""

    STORE_SAVED = auto()
    MODEL_SAVED = auto()
    PREDICTIONS_DRAFTED = auto()
    PREDICTIONS_PUBLISHED = auto()


class RatingJob:
    """Runs the feature, training and scoring stages in one workspace.

    A stage is complete exactly when its manifest is published, so there is no separate progress
    log that could get out of sync with the data. An interrupted stage is rerun and its partial
    output is ignored. Instances are stateless, so any process can resume the job.
    """

    def __init__(
        self, dataset: Dataset, workspace: Workspace, settings: BoostingSettings
    ):
        self._dataset = dataset
        self._workspace = workspace
        self._settings = settings
        self._job = VersionedFolder(dataset.spark, f"{workspace.folder}/job")
        self._store = VersionedFolder(dataset.spark, workspace.store_path)
        self._model = VersionedFolder(dataset.spark, workspace.model_path)
        self._predictions = VersionedFolder(
            dataset.spark, f"{workspace.folder}/predictions"
        )

    def run(
        self, until: Milestone = Milestone.PREDICTIONS_PUBLISHED
    ) -> list[Milestone]:
        """Run pending stages up to `until` and return the milestones reached in this run."""
        self._claim_workspace()
        return list(self._work(until))

    def _claim_workspace(self) -> None:
        """Record the input fingerprint on the first run; reject mismatched inputs or settings."""
        folder = self._workspace.folder
        inputs = {"inputs": self._dataset.fingerprint()}
        if not self._job.is_published() and not self._store.is_published():
            self._job.publish(inputs, self._job.latest())
        if self._job.latest().manifest != inputs:
            raise ValueError(f"{folder} belongs to a job with other input files")
        if self._model.is_published():
            saved_settings = BoostingSettings(**self._model.manifest()["settings"])
            if saved_settings != self._settings:
                raise ValueError(f"{folder} belongs to a job with {saved_settings}")

    def predictions(self) -> DataFrame:
        """Return the published predictions. Raises if the job has not finished."""
        return self._predictions.read_table(self._predictions.manifest())

    def _work(self, until: Milestone) -> Iterator[Milestone]:
        dataset = self._dataset
        spark = self._dataset.spark

        def should_run(stage: VersionedFolder, milestone: Milestone) -> bool:
            return milestone.value <= until.value and not stage.is_published()

        if should_run(self._store, Milestone.STORE_SAVED):
            FeatureStore.fit(dataset).save(self._store.root)
            yield Milestone.STORE_SAVED

        if should_run(self._model, Milestone.MODEL_SAVED):
            store = FeatureStore.load(spark, self._store.root)
            train_model(store, dataset.history, self._settings).save(
                spark, self._model.root
            )
            yield Milestone.MODEL_SAVED

        if should_run(self._predictions, Milestone.PREDICTIONS_DRAFTED):
            store, model = self._workspace.load()
            staged = self._predictions.write_table(
                model.score(store, dataset.test), "predictions"
            )
            yield Milestone.PREDICTIONS_DRAFTED
            if until is Milestone.PREDICTIONS_PUBLISHED:
                self._predictions.publish(staged, self._predictions.latest())
                yield Milestone.PREDICTIONS_PUBLISHED
