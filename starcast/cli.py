"""Command-line interface: `python -m starcast <command> ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from starcast.jobs.folder import predict_folder
from starcast.jobs.resumable import RatingJob
from starcast.jobs.retraining import ModelRegistry
from starcast.jobs.scoring import Workspace, explain, score_pairs
from starcast.jobs.updates import StoredTables
from starcast.models.boosting import BoostingSettings
from starcast.operators.baseline import Baseline
from starcast.plans.catalog import get_named_queries
from starcast.session import build_session
from starcast.sources.audit import audit_folder
from starcast.sources.dataset import Dataset
from starcast.sources.delivery import Delivery, load_delivery
from starcast.sources.predictions_csv import write_predictions
from starcast.sources.ratings_csv import TEST_FILE
from starcast.storage.outputs import write_output
from starcast.storage.versions import VersionedFolder
from starcast.streaming import tables
from starcast.streaming.ingest import RatingIngest
from starcast.streaming.job import StreamingJob

# Maps each streaming job to the CLI option that supplies its static input, if any.
_STREAM_REQUIRED_OPTIONS = {
    "predictions": "work",
    "ratings": "header",
    "businesses": None,
    "profiles": "dataset",
    "activity": None,
    "monthly-tips": None,
    "errors": "dataset",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on a folder of raw files, predict a test file and write the predictions as CSV."""
    workspace = Workspace(spark, options.work or f"{options.output.rstrip('/')}.work")
    delivery = _build_delivery(spark, options)
    print(
        predict_folder(delivery, workspace, options.output, _settings(options)).report
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict another test file with the store and model that an earlier run saved."""
    delivery = Delivery(spark, options.work, {TEST_FILE: options.test_file})
    pairs = load_delivery(delivery, f"{options.work}/pairs", TEST_FILE).test
    workspace = _load_workspace(spark, options.work)
    scored = score_pairs(workspace, pairs, f"{options.work}/scored")
    write_predictions(scored.rows, options.output)
    if options.explain:
        write_output(explain(workspace, pairs), options.explain)
    print(scored.report)


def _load_workspace(spark: SparkSession, path: str) -> Workspace:
    registry = ModelRegistry(spark, path)
    return registry.serving() if registry.exists() else Workspace(spark, path)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files and keys in a folder of raw files, and which are unread or missing."""
    report = audit_folder(_build_delivery(spark, options)).orderBy(
        "file_name", "key_name"
    )
    for row in report.toLocalIterator():
        print(*row, sep="\t")


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take in a folder of raw files, retrain, and serve the new model if it predicts better."""
    registry = ModelRegistry(spark, options.served)
    base = Dataset(spark, options.dataset)
    delivery = _build_delivery(spark, options)
    settings = _settings(options)
    for version, status in registry.take_in(
        base, delivery, options.delivery_id, settings
    ).items():
        print(version, status)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of raw files into typed tables, and account for every line."""
    load_delivery(_build_delivery(spark, options), options.dataset).report().show(
        truncate=False
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit, train and score on typed tables; run it again to continue after a stop."""
    dataset = Dataset(spark, options.dataset)
    workspace = Workspace(spark, options.work)
    job = RatingJob(dataset, workspace, _settings(options))
    for stage in job.run():
        print(stage.name.lower().replace("_", " "))
    write_predictions(job.predictions(), options.output)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a loaded delivery into the stored tables, once, however often it is offered."""
    stored_tables = StoredTables(spark, options.stored)
    updated_tables = stored_tables.merge(
        Dataset(spark, options.dataset), options.delivery_id
    )
    print(f"merged into: {', '.join(updated_tables) or 'nothing'}")
    if options.export:
        for name, table in stored_tables.read().items():
            write_output(table, f"{options.export}/{name}")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in an inbox."""
    required_option = _STREAM_REQUIRED_OPTIONS[options.name]
    if required_option and not getattr(options, required_option):
        raise SystemExit(f"the {options.name} stream needs --{required_option}")
    job = _build_streaming_job(spark, options)
    job.watch(options.inbox, options.every).awaitTermination()
    if options.export:
        write_output(job.read(), options.export)


def _build_streaming_job(
    spark: SparkSession, options: argparse.Namespace
) -> StreamingJob:
    root = options.stored
    dataset = Dataset(spark, options.dataset)
    match options.name:
        case "predictions":
            return tables.StreamedPredictions(
                _load_workspace(spark, options.work), root
            )
        case "ratings":
            return RatingIngest(spark, root, dict(options.header))
        case "businesses":
            return tables.StreamedBusinesses(spark, root)
        case "profiles":
            return tables.StreamedProfiles(dataset.businesses, root)
        case "activity":
            return tables.StreamedActivity(spark, root)
        case "monthly-tips":
            return tables.StreamedMonthlyTips(spark, root)
        case _:
            return tables.StreamedErrors(
                Baseline.fit(dataset.users, dataset.businesses), root
            )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on typed tables, and show its first rows or write it as Parquet."""
    query = get_named_queries()[options.name]
    kwargs = {}
    parameters = inspect.signature(query).parameters
    if "settings" in parameters:
        kwargs["settings"] = _settings(options, parameters["settings"].default)
    elif _get_setting_overrides(options):
        raise SystemExit(f"{options.name} grows no trees")
    if "save_to" in parameters:
        kwargs["save_to"] = options.save_to
    elif options.save_to:
        raise SystemExit(f"{options.name} has nothing to save")

    logging.getLogger("starcast").setLevel(logging.INFO)
    result = query(spark, options.dataset, **kwargs)
    if options.output:
        write_output(result, options.output)
    else:
        result.show(truncate=False)


def _list_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data that the newest version of a store, model or stored table does not need."""
    for path in VersionedFolder(spark, options.folder).unused_data():
        print(path)


def _build_delivery(spark: SparkSession, options: argparse.Namespace) -> Delivery:
    paths = {
        "train.csv": options.train_file,
        "val.csv": options.val_file,
        TEST_FILE: options.test_file,
    }
    path_overrides = {name: path for name, path in paths.items() if path}
    return Delivery(spark, options.folder, path_overrides, options.sign_up_key)


def _get_setting_overrides(options: argparse.Namespace) -> dict:
    values = {
        field.name: getattr(options, field.name) for field in fields(BoostingSettings)
    }
    return {name: value for name, value in values.items() if value is not None}


def _settings(
    options: argparse.Namespace, defaults: BoostingSettings = BoostingSettings()
) -> BoostingSettings:
    return replace(defaults, **_get_setting_overrides(options))


def _build_parser() -> argparse.ArgumentParser:
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("folder", help="folder with the delivered CSV and JSON files")
    files.add_argument(
        "--train-file", help="path of the training ratings, if not train.csv there"
    )
    files.add_argument(
        "--val-file", help="path of the validation ratings, if not val.csv there"
    )
    files.add_argument(
        "--sign-up-key", default="member_since", help="key of a user's sign-up day"
    )

    boosting = argparse.ArgumentParser(add_help=False)
    for field in fields(BoostingSettings):
        flag = f"--{field.name.replace('_', '-')}"
        boosting.add_argument(
            flag, type=field.type, help=f"{field.default} in production"
        )

    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict business ratings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    predict = add_command("predict", _predict, files, boosting)
    predict.add_argument(
        "test_file", help="CSV of the user and business pairs to predict"
    )
    predict.add_argument("output", help="folder for the CSV of predictions")
    predict.add_argument(
        "--work", help="folder for tables, store and model (<output>.work)"
    )

    score = add_command("score", _score)
    score.add_argument("work", help="work folder of the earlier run")
    score.add_argument(
        "test_file", help="CSV of the user and business pairs to predict"
    )
    score.add_argument("output", help="folder for the CSV of predictions")
    score.add_argument(
        "--explain", help="folder for each feature's part in each prediction"
    )

    audit = add_command("audit", _audit, files)
    audit.add_argument(
        "--test-file", help="path of the test pairs, if not test.csv there"
    )

    retrain = add_command("retrain", _retrain, files, boosting)
    retrain.add_argument(
        "dataset", help="folder of the typed tables that deliveries add to"
    )
    retrain.add_argument("served", help="folder of all deliveries and model versions")
    retrain.add_argument(
        "delivery_id", help="name by which a repeated delivery is recognised"
    )
    retrain.add_argument(
        "--test-file", help="path of the test pairs, if not test.csv there"
    )

    load = add_command("load", _load, files)
    load.add_argument("dataset", help="folder for the typed tables")
    load.add_argument(
        "--test-file", help="path of the test pairs, if not test.csv there"
    )

    run = add_command("run", _run, boosting)
    run.add_argument("dataset", help="folder of typed tables")
    run.add_argument("work", help="folder in which the job keeps its finished stages")
    run.add_argument("output", help="folder for the CSV of predictions")

    merge = add_command("merge", _merge)
    merge.add_argument("dataset", help="folder of the delivery's typed tables")
    merge.add_argument("stored", help="folder of the stored tables")
    merge.add_argument(
        "delivery_id", help="name by which a repeated delivery is recognised"
    )
    merge.add_argument(
        "--export", help="folder for plain Parquet copies of the merged tables"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAM_REQUIRED_OPTIONS)
    stream.add_argument(
        "inbox", help="folder with a subfolder per input table, such as tips"
    )
    stream.add_argument(
        "stored", help="folder of the table and of the stream's progress"
    )
    stream.add_argument(
        "--every", help="interval such as '1 minute'; else it stops when caught up"
    )
    stream.add_argument("--work", help="work folder with the store and model")
    stream.add_argument("--dataset", help="typed tables with the businesses and users")
    stream.add_argument("--header", nargs=2, action="append", metavar=("FILE", "LINE"))
    stream.add_argument(
        "--export", help="folder for a plain Parquet copy, once caught up"
    )

    query = add_command("query", _query, boosting)
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("dataset", help="folder of typed tables")
    query.add_argument("--output", help="folder for the result")
    query.add_argument(
        "--save-to", help="folder for the model and features that the query fits"
    )

    unused = add_command("unused", _list_unused)
    unused.add_argument("folder", help="folder with the subfolders data and versions")
    return parser
