"""End-to-end job that turns raw input files into a model, an error report and CSV predictions."""

from starcast.features.store import FeatureStore
from starcast.jobs.scoring import ScoredPairs, Workspace, score_pairs
from starcast.models.boosting import BoostingSettings
from starcast.sources.delivery import Delivery, load_delivery
from starcast.sources.predictions_csv import write_predictions
from starcast.storage.outputs import validate_output_path


def predict_folder(
    delivery: Delivery,
    workspace: Workspace,
    output_path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> ScoredPairs:
    """Train on the delivery's training and validation ratings and score its test file.

    The CSV is written to `output_path`. The workspace stores the typed tables, quarantined
    records, feature store, model, scored rows and error report.
    """
    validate_output_path(workspace.spark, output_path)
    dataset = load_delivery(delivery, f"{workspace.folder}/tables")
    workspace.train(FeatureStore.fit(dataset), dataset.history, settings)
    scored = score_pairs(workspace, dataset.test, f"{workspace.folder}/scored")
    write_predictions(scored.rows, output_path)
    return scored
