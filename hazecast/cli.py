"""The command line: one subcommand for each job."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast import schema
from hazecast.jobs import features, forecasting, reports, store, training
from hazecast.jobs.backtest import run_backtest
from hazecast.jobs.export import export_csv
from hazecast.jobs.repair import repair_store
from hazecast.jobs.retraining import DEGRADATION_THRESHOLD, retrain_degraded
from hazecast.jobs.tuning import NUM_FOLDS, RIDGE_ALPHAS, tune_ridge
from hazecast.models.ensemble import ALGORITHMS, TrainingSettings
from hazecast.models.evaluation import evaluate
from hazecast.models.forecast import alerts
from hazecast.models.requests import RequestDesk
from hazecast.models.trained import TrainedModel, list_trained
from hazecast.operators.features import FORECAST_DAYS
from hazecast.operators.splits import SEED, TEST_SHARE
from hazecast.plans.catalog import get_named_queries
from hazecast.session import build_session
from hazecast.sources.backups import Backups, load_backup_folder
from hazecast.sources.table import Table, read_rows
from hazecast.streaming import ingest, serving
from hazecast.streaming.features import derive_features
from hazecast.streaming.feed import read_feed
from hazecast.workspace import Workspace

LOCATION_ARGS = {
    "workspace": "the folder that holds the jobs' tables",
    "stations": "the table of stations",
    "payloads": "the table of the provider's responses",
    "readings": "the table of raw readings",
    "store": "the feature store",
    "saves": "the table of the stations' saved models",
    "requests": "the table of forecast requests",
    "batch": "the table of new feature rows",
    "feed": "the folder in which Parquet files arrive",
    "output": "where to write the result",
    "data": "the folder of input tables",
}

# Each stream, and the declared schema of the files that it reads.
STREAMS = {
    "ingest": (ingest.ingest_readings, schema.READINGS_SCHEMA),
    "features": (derive_features, schema.READINGS_SCHEMA),
    "current-air": (serving.track_current_air, schema.READINGS_SCHEMA),
    "append-features": (ingest.append_features, schema.FEATURE_BATCH_SCHEMA),
    "append-recent": (ingest.append_recent_features, schema.FEATURE_BATCH_SCHEMA),
    "combine-payloads": (ingest.combine_payloads, schema.LIVE_PAYLOADS_SCHEMA),
    "corrections": (ingest.upsert_corrections, schema.TEXT_READINGS_SCHEMA),
}


def _read_inputs(
    spark: SparkSession, args: Namespace, *locations: str
) -> list[DataFrame]:
    return [read_rows(spark, getattr(args, location)) for location in locations]


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load existing readings, text corrections, features or saved models into a workspace."""
    workspace = Workspace(spark, args.workspace)
    if args.readings:
        store.import_readings(read_rows(spark, args.readings), workspace)
    if args.text_readings:
        store.upsert_text_readings(read_rows(spark, args.text_readings), workspace)
    if args.store:
        workspace.feature_store.replace(read_rows(spark, args.store))
    if args.saves:
        training.register_saves(read_rows(spark, args.saves), workspace)


def _hourly(spark: SparkSession, args: Namespace) -> object:
    """Turn landed air and weather responses into stored feature rows."""
    inputs = _read_inputs(spark, args, "payloads", "stations")
    return features.run_hourly(*inputs, Workspace(spark, args.workspace), args.run_time)


def _backfill(spark: SparkSession, args: Namespace) -> object:
    """Build training history from archived weather."""
    inputs = (
        *_read_inputs(spark, args, "payloads", "stations"),
        Workspace(spark, args.workspace),
    )
    if not args.resume:
        return features.run_backfill(*inputs, args.run_time, args.start, args.end)
    if args.start or args.end:
        raise ValueError(
            "a resumed backfill finds its own dates; leave out --start and --end"
        )
    return features.resume_backfill(*inputs, args.run_time)


def _rebuild(spark: SparkSession, args: Namespace) -> object:
    """Rebuild the whole feature table from raw history, and with a workspace train on it too."""
    inputs = (
        *_read_inputs(spark, args, "readings", "stations"),
        Table(spark, args.output),
    )
    if not args.workspace:
        return f"{features.rebuild_features(*inputs, args.run_time)} rows"
    workspace = Workspace(spark, args.workspace)
    options = (args.run_time, args.start, args.end, _build_training_settings(args))
    return training.rebuild_and_train(*inputs, workspace, *options).leaderboard


def _build_training_settings(args: Namespace) -> TrainingSettings:
    names = (
        "all_numeric",
        "numeric_text",
        "stored_features",
        "order_column",
        "progress_folder",
    )
    options = {name: getattr(args, name) for name in names if name in args}
    return TrainingSettings(args.algorithms, args.test_share, args.seed, **options)


def _load_training_rows(
    workspace: Workspace, args: Namespace, *period: datetime | None
) -> DataFrame:
    def read_backup() -> DataFrame:
        if args.backups:
            return load_backup_folder(workspace.spark, args.backups).rows
        return workspace.feature_backup.read()

    path = args.store or workspace.feature_store.path
    return training.load_training_rows(workspace.spark, path, read_backup, *period)


def _train(spark: SparkSession, args: Namespace) -> object:
    """Train, compare and register models."""
    workspace = Workspace(spark, args.workspace)
    settings = _build_training_settings(args)
    if args.backup_columns:
        if not args.backups or args.per_station or args.start or args.end:
            raise ValueError(
                "--backup-columns needs --backups, and pools all stations and times"
            )
        backups = Backups.from_folder(spark, args.backups)
        return training.train_from_backups(
            backups, workspace, args.run_time, settings
        ).leaderboard
    rows = _load_training_rows(workspace, args, args.start, args.end)
    if args.per_station:
        if args.all_numeric or args.numeric_text or args.stored_features:
            raise ValueError("the stations' own models always use the usual inputs")
        predictions = training.train_station_models(
            rows, workspace, args.run_time, args.test_share
        )
        return evaluate(predictions, [schema.STATION])
    return training.run_training(rows, workspace, args.run_time, settings).leaderboard


def _tune(spark: SparkSession, args: Namespace) -> object:
    """Choose the ridge penalty by cross-validation, and register the model refitted with it."""
    workspace = Workspace(spark, args.workspace)
    rows = workspace.feature_store.read()
    return tune_ridge(rows, workspace, args.run_time, args.penalties, args.folds)


def _retrain(spark: SparkSession, args: Namespace) -> object:
    """Retrain the stations whose own model is unusable or has decayed, and promote better ones."""
    workspace = Workspace(spark, args.workspace)
    rows = workspace.feature_store.read()
    return retrain_degraded(
        rows, workspace.station_models, args.run_time, args.threshold
    )


def _trees(spark: SparkSession, args: Namespace) -> object:
    """List every node of a registered boosted model."""
    registry = Workspace(spark, args.workspace).model_registry
    return TrainedModel.load(registry, args.model).model.nodes(spark)


def _models(spark: SparkSession, args: Namespace) -> object:
    """List the trained models, newest first, with their errors."""
    return list_trained(Workspace(spark, args.workspace).model_registry.read())


def _score(spark: SparkSession, args: Namespace) -> object:
    """Score a batch of new rows with a trained model."""
    workspace = Workspace(spark, args.workspace)
    batch = read_rows(spark, args.batch)
    trained = TrainedModel.load(workspace.model_registry, args.model)
    return forecasting.score_batch(
        batch, workspace.feature_store.read(like=batch), trained
    )


def _backtest(spark: SparkSession, args: Namespace) -> object:
    """Replay a trained model's forecasts over the test period, beside the naive forecasts."""
    workspace = Workspace(spark, args.workspace)
    trained = TrainedModel.load(workspace.model_registry, args.model)
    return run_backtest(workspace.feature_store.read(), trained, args.days)


def _forecast(spark: SparkSession, args: Namespace) -> object:
    """Forecast every station from registered models, and list the alerts."""
    workspace = Workspace(spark, args.workspace)
    if args.train:
        _show_result(_train(spark, args))
    rows = _load_training_rows(workspace, args)
    if args.per_station:
        saves = workspace.station_models.read()
        forecasts = forecasting.run_forecast(
            rows, saves, workspace, args.run_time, args.days
        )
    else:
        forecasts = forecasting.run_pooled_forecast(
            rows, workspace, args.run_time, args.days
        )
    _show_result(forecasts)
    return alerts(rows, forecasts)


def _answer(spark: SparkSession, args: Namespace) -> object:
    """Answer logged or arriving forecast requests with the best registered model."""
    workspace = Workspace(spark, args.workspace)

    def open_desk() -> RequestDesk:
        return forecasting.open_desk(
            read_rows(spark, args.stations), workspace, args.per_station
        )

    if args.feed:
        feed = read_feed(spark, args.feed, schema.REQUESTS_SCHEMA, args.max_files)
        serving.serve_requests(
            feed, open_desk, workspace, args.every
        ).awaitTermination()
    else:
        forecasting.answer_requests(
            open_desk(), read_rows(spark, args.requests), workspace
        )
    return f"the answers are in {workspace.answers.path}"


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Take in folders of arriving requests, rows and models, and answer from what came before."""
    feeds = (
        read_feed(spark, args.requests, schema.REQUESTS_SCHEMA),
        read_feed(spark, args.store, schema.STORED_ROWS_SCHEMA),
        read_feed(spark, args.saves, schema.MODEL_SAVES_SCHEMA),
    )
    stations = read_rows(spark, args.stations)
    workspace = Workspace(spark, args.workspace)
    serving.serve_live(*feeds, stations, workspace, args.every).awaitTermination()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream over a folder of arriving files."""
    start, feed_schema = STREAMS[args.name]
    feed = read_feed(spark, args.feed, feed_schema, args.max_files)
    options = {"dense": args.dense_stations} if start is derive_features else {}
    start(
        feed, Workspace(spark, args.workspace), args.every, **options
    ).awaitTermination()


def _recover(spark: SparkSession, args: Namespace) -> object:
    """Append the feature rows of a feed that came too late for the append-recent stream."""
    landed = spark.read.schema(schema.FEATURE_BATCH_SCHEMA).parquet(args.feed)
    return ingest.recover_late_features(
        landed, Workspace(spark, args.workspace), args.run_time
    )


def _repair(spark: SparkSession, args: Namespace) -> object:
    """Remove the store's placeholder and repeated rows, and refill it from the raw history."""
    workspace = Workspace(spark, args.workspace)
    stations = read_rows(spark, args.stations)
    readings = read_rows(spark, args.readings or workspace.raw_history.path)
    return repair_store(workspace.feature_store, readings, stations, args.run_time)


def _maintain(spark: SparkSession, args: Namespace) -> object:
    """Remove repeated, placeholder or all rows from the store, or tidy a table's folders."""
    table = Workspace(spark, args.workspace).table(args.table)
    if args.merge_folders:
        return f"{len(store.compact_partitions(table))} days merged"
    if args.list_expired:
        return "\n".join(table.expired_folders()) or None
    if args.deduplicate:
        return store.deduplicate_store(table)
    if args.truncate:
        return store.truncate(table, confirmed=args.confirm)
    return store.delete_where(table, args.delete_where)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the feature store as CSV, newest first."""
    export_csv(read_rows(spark, args.store), args.output)


def _quality(spark: SparkSession, args: Namespace) -> object:
    """Check the feature store for gaps, repeats and drift."""
    report = reports.check_quality(spark, args.store, args.readings)
    _show_result(report.store)
    _show_result(report.raw_history)
    return report.stations


def _overfitting(spark: SparkSession, args: Namespace) -> object:
    """Check whether each station's labels vary enough to learn from."""
    return reports.check_overfitting(spark, args.store)


def _query(spark: SparkSession, args: Namespace) -> object:
    """Run a named query over a folder of tables."""
    return get_named_queries()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hazecast", description="Air-quality jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, needs: Sequence[str], takes: Sequence[str] = (), timed=False
    ):
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in (*needs, *takes):
            sub.add_argument(
                f"--{name}", required=name in needs, help=LOCATION_ARGS[name]
            )
        if timed:
            sub.add_argument(
                "--run-time", type=datetime.fromisoformat, default=datetime.now()
            )
        return sub

    load = command(_load, ["workspace"], ["readings", "store", "saves"])
    load.add_argument(
        "--text-readings", help="a table of readings as text, to merge in"
    )

    command(_hourly, ["payloads", "stations", "workspace"], timed=True)
    backfill = command(_backfill, ["payloads", "stations", "workspace"], timed=True)
    backfill.add_argument("--start", type=date.fromisoformat)
    backfill.add_argument("--end", type=date.fromisoformat)
    backfill.add_argument(
        "--resume", action="store_true", help="start after each last reading"
    )
    rebuild = command(
        _rebuild, ["readings", "stations", "output"], ["workspace"], timed=True
    )

    train = command(_train, ["workspace"], ["store"], timed=True)
    forecast = command(_forecast, ["workspace"], ["store"], timed=True)
    forecast.add_argument("--train", action="store_true", help="train the models first")
    for sub in (train, forecast, rebuild):
        sub.add_argument(
            "--start", type=datetime.fromisoformat, help="first time to train on"
        )
        sub.add_argument(
            "--end", type=datetime.fromisoformat, help="last time to train on"
        )
        sub.add_argument(
            "--algorithms", nargs="+", choices=ALGORITHMS, default=ALGORITHMS
        )
        sub.add_argument("--test-share", type=float, default=TEST_SHARE)
        sub.add_argument("--seed", type=int, default=SEED)
        sub.add_argument(
            "--progress-folder", help="where boosting saves its rounds, and resumes"
        )
    for sub in (train, forecast):
        sub.add_argument(
            "--backups", help="a folder of backups, used if the store cannot be"
        )
        sub.add_argument(
            "--all-numeric", action="store_true", help="use every numeric column"
        )
        sub.add_argument(
            "--stored-features", action="store_true", help="do not derive them anew"
        )
        sub.add_argument(
            "--numeric-text", action="store_true", help="also numbers held as text"
        )
        sub.add_argument(
            "--backup-columns", action="store_true", help="only the backups' columns"
        )
        sub.add_argument(
            "--order-column", default="doc_id", help="orders a store without times"
        )

    tune = command(_tune, ["workspace"], timed=True)
    tune.add_argument("--penalties", nargs="+", type=float, default=RIDGE_ALPHAS)
    tune.add_argument("--folds", type=int, default=NUM_FOLDS)
    retrain = command(_retrain, ["workspace"], timed=True)
    retrain.add_argument(
        "--threshold",
        type=float,
        default=DEGRADATION_THRESHOLD,
        help="growth of the error",
    )
    trees = command(_trees, ["workspace"])
    trees.add_argument("--model", required=True, choices=TrainingSettings().boosters)

    models = command(_models, ["workspace"])
    score = command(_score, ["batch", "workspace"])
    backtest = command(_backtest, ["workspace"])
    for sub in (score, backtest):
        sub.add_argument(
            "--model", help="a trained model's name; by default the best one"
        )
    for sub in (forecast, backtest):
        sub.add_argument("--days", type=int, default=FORECAST_DAYS)

    answer = command(_answer, ["stations", "workspace"])
    for sub in (train, forecast, answer):
        sub.add_argument(
            "--per-station", action="store_true", help="one model for each station"
        )
    source = answer.add_mutually_exclusive_group(required=True)
    for name in ("requests", "feed"):
        source.add_argument(f"--{name}", help=LOCATION_ARGS[name])
    stream = command(_stream, ["feed", "workspace"])
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--dense-stations", nargs="+", type=int, default=(), metavar="ID"
    )
    command(_recover, ["feed", "workspace"], timed=True)
    serve = command(_serve, ["requests", "store", "saves", "stations", "workspace"])
    for sub in (answer, stream, serve):
        sub.add_argument(
            "--every", help="keep running at this interval, such as '1 hour'"
        )
    for sub in (answer, stream):
        sub.add_argument(
            "--max-files", type=int, help="the most files in one micro-batch"
        )

    maintain = command(_maintain, ["workspace"])
    action = maintain.add_mutually_exclusive_group(required=True)
    action.add_argument("--deduplicate", action="store_true")
    action.add_argument(
        "--delete-where", nargs="?", const=store.PLACEHOLDER_CONDITION, metavar="SQL"
    )
    action.add_argument("--truncate", action="store_true")
    action.add_argument(
        "--merge-folders", action="store_true", help="join small folders"
    )
    action.add_argument(
        "--list-expired", action="store_true", help="folders that no reader needs"
    )
    maintain.add_argument(
        "--table", default="feature_store", help="a table of the workspace"
    )
    maintain.add_argument(
        "--confirm", action="store_true", help="required with --truncate"
    )

    command(_repair, ["stations", "workspace"], ["readings"], timed=True)
    command(_export, ["store", "output"])
    quality = command(_quality, ["store", "readings"])
    overfitting = command(_overfitting, ["store"])
    query = command(_query, ["data"])
    query.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of those below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {run.__doc__}" for name, run in get_named_queries().items()
    )
    for sub in (
        quality,
        overfitting,
        query,
        models,
        score,
        backtest,
        tune,
        retrain,
        trees,
    ):
        sub.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
    return parser


def _show_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError, PermissionError) as error:
        print(f"hazecast: {error}", file=sys.stderr)
        return 1
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    else:
        _show_result(result)
    return 0
