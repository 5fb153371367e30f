"""Command-line interface. Run with ``python -m ratingflow COMMAND ...`` or spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from ratingflow.incremental.deliveries import ChangedDeliveryError
from ratingflow.models.settings import PRESETS, TUNED_SETTINGS, BoostingSettings
from ratingflow.models.tuning import SPACES, TUNABLE_SETTINGS, SearchSpace
from ratingflow.plans import (
    ab_testing,
    archived_files,
    collaborative,
    features,
    maintenance,
    model_selection,
    rating_statistics,
    raw_files,
    serving_log,
    streams,
    tree_models,
)
from ratingflow.session import build_session
from ratingflow.sources.audit import audit_files
from ratingflow.sources.feed_files import BadInputError, feed_paths
from ratingflow.sources.feeds import ALL_FEEDS, Feed
from ratingflow.sources.ingest import check_files, ingest_feeds
from ratingflow.sources.outputs import check_safe_to_overwrite, replace_table

_JOB_MODULES = (
    archived_files,
    features,
    rating_statistics,
    tree_models,
    model_selection,
    collaborative,
    ab_testing,
    serving_log,
    maintenance,
    streams,
)

_FEEDS = {feed.name: feed for feed in ALL_FEEDS}


def _repeatable_option(metavar: str, description: str) -> dict[str, object]:
    return {"action": "append", "default": [], "metavar": metavar, "help": description}


_ARGUMENTS = {
    "data_folder": {"help": "folder with the rating files and the five JSON feeds"},
    "pairs": {"help": "CSV file, folder or pattern with the pairs to score"},
    "output": {"help": "where to write the result, replacing earlier output"},
    "quarantine": {"help": "where to write the bad lines"},
    "model": {"help": "folder of the saved model"},
    "job": {"help": "one of the jobs that the command 'jobs' lists"},
    "tables": {"help": "folder with the Parquet tables"},
    "--strict": {"action": "store_true", "help": "stop if any line is bad"},
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV file instead of a folder",
    },
    "--keep": {
        "metavar": "PATH",
        "help": "where the job keeps the tables or models it stores",
    },
    "--preset": {"choices": PRESETS, "help": "the model settings to start from"},
    "--set": _repeatable_option(
        "NAME=VALUE", f"change one model setting: {', '.join(asdict(TUNED_SETTINGS))}"
    ),
    "--feed": _repeatable_option(
        "FEED=PATH", f"read a feed from exactly this path: {', '.join(_FEEDS)}"
    ),
    "--space": {"choices": SPACES, "help": "the search space to start from"},
    "--range": _repeatable_option(
        "NAME=LEAST,GREATEST", "search a setting between these values"
    ),
    "--grid": _repeatable_option("NAME=VALUE,...", "one axis of the grid to search"),
    "--vary": _repeatable_option(
        "NAME=VALUE", "the value at which a setting's sensitivity is measured"
    ),
    "--trials": {"type": int, "help": "how many settings a random search draws"},
    "--concurrent-fits": {
        "type": int,
        "help": "how many models a search fits side by side",
    },
    "--batches": {"type": int, "help": "into how many batches a new delivery is cut"},
    "--delivery": {
        "metavar": "NAME",
        "help": "a name for new content in a folder used before",
    },
}


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a directory of Parquet tables, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _parse_overrides(
    overrides: Sequence[str],
    allowed_names: Collection[str],
    num_values: int | None = None,
) -> dict[str, tuple]:
    """Parse NAME=VALUE,... arguments, each with ``num_values`` values of its setting's type."""
    parsed = {}
    for override in overrides:
        name, _, raw_values = override.partition("=")
        try:
            parsed[name] = tuple(
                map(type(asdict(TUNED_SETTINGS)[name]), raw_values.split(","))
            )
        except (KeyError, ValueError):
            raise UsageError(f"cannot set {override}") from None
        if name not in allowed_names or num_values not in (None, len(parsed[name])):
            raise UsageError(f"cannot set {override}")
    return parsed


def _parse_scalar_overrides(
    overrides: Sequence[str], allowed_names: Collection[str]
) -> dict[str, float]:
    return {
        name: value
        for name, (value,) in _parse_overrides(overrides, allowed_names, 1).items()
    }


def _resolve_boosting_settings(
    args: argparse.Namespace, default: BoostingSettings = TUNED_SETTINGS
) -> BoostingSettings:
    return replace(
        PRESETS.get(args.preset, default),
        **_parse_scalar_overrides(args.set, asdict(TUNED_SETTINGS)),
    )


def _resolve_search_space(
    args: argparse.Namespace, default: SearchSpace
) -> SearchSpace:
    ranges = _parse_overrides(args.range, TUNABLE_SETTINGS, 2)
    if any(lower > upper for lower, upper in ranges.values()):
        raise UsageError("a range starts with its least value")
    return replace(SPACES.get(args.space, default), **ranges)


def _parse_feed_paths(args: argparse.Namespace) -> dict[Feed, list[str]]:
    paths_by_feed: dict[Feed, list[str]] = {}
    for name, _, path in (feed_arg.partition("=") for feed_arg in args.feed):
        if name not in _FEEDS or not path:
            raise UsageError(f"cannot read {name}={path}")
        paths_by_feed.setdefault(_FEEDS[name], []).append(path)
    return paths_by_feed


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to a data folder and write a predicted rating for every pair."""
    settings = _resolve_boosting_settings(args)
    paths = (args.data_folder, args.pairs, args.output)
    elapsed_seconds = raw_files.predict_ratings(
        spark, *paths, settings, args.strict, args.single_file, _parse_feed_paths(args)
    )
    print(f"{settings}\nElapsed: {elapsed_seconds:.1f} s")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to a data folder and print its errors on labelled pairs."""
    paths = args.data_folder, args.pairs, args.quarantine
    report = raw_files.validate_model(
        spark,
        *paths,
        _resolve_boosting_settings(args),
        args.strict,
        _parse_feed_paths(args),
    )
    report.show(truncate=False)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to a data folder and save it."""
    model = raw_files.train_model(
        spark,
        args.data_folder,
        args.model,
        _resolve_boosting_settings(args),
        args.strict,
        _parse_feed_paths(args),
    )
    print(model.settings)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a saved model's predicted rating for every pair."""
    paths = args.model, args.data_folder, args.pairs, args.output
    raw_files.score_pairs(
        spark, *paths, args.strict, args.single_file, _parse_feed_paths(args)
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the bad lines and the missing feeds of a data folder."""
    paths = feed_paths(
        args.data_folder, pairs_path=args.pairs, named=_parse_feed_paths(args)
    )
    problems = check_files(spark, paths, args.quarantine, args.strict).problems()
    print("\n".join(problems) or "no problems")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the feeds of a data folder to typed Parquet tables."""
    paths = feed_paths(
        args.data_folder, pairs_path=args.pairs, named=_parse_feed_paths(args)
    )
    ingest_feeds(spark, paths, args.output, args.strict)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the training and the scoring feature table of a data folder."""
    paths = args.data_folder, args.pairs, args.output
    raw_files.write_feature_tables(spark, *paths, args.strict, _parse_feed_paths(args))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-check the files specified for the seven feeds and write the audit counts."""
    check_safe_to_overwrite(spark, args.output)
    replace_table(audit_files(spark, _parse_feed_paths(args)), args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a folder of Parquet tables and write its result as Parquet."""
    job = get_table_jobs().get(args.job)
    if job is None:
        raise UsageError(f"there is no job called {args.job}")
    parameters = inspect.signature(job).parameters
    cli_options = {
        "output": args.keep,
        "strict": args.strict,
        "settings": args.preset or args.set,
        "space": args.space or args.range,
        "grid": _parse_overrides(args.grid, TUNABLE_SETTINGS),
        "trial_values": _parse_scalar_overrides(args.vary, TUNABLE_SETTINGS),
        "trials": args.trials,
        "concurrent_fits": args.concurrent_fits,
        "batches": args.batches,
        "delivery": args.delivery,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := sorted(options.keys() - parameters.keys()):
        raise UsageError(f"{args.job} has no option for {', '.join(unsupported)}")
    if "settings" in options:
        options["settings"] = _resolve_boosting_settings(
            args, parameters["settings"].default
        )
    if "space" in options:
        options["space"] = _resolve_search_space(args, parameters["space"].default)
    check_safe_to_overwrite(spark, args.output)
    replace_table(job(spark, args.tables, **options), args.output)


_COMMANDS = {
    "predict": (
        _predict,
        "data_folder pairs output --feed --strict --single-file --preset --set",
    ),
    "validate": (
        _validate,
        "data_folder pairs quarantine --feed --strict --preset --set",
    ),
    "train": (_train, "data_folder model --feed --strict --preset --set"),
    "score": (_score, "model data_folder pairs output --feed --strict --single-file"),
    "check": (_check, "data_folder pairs quarantine --feed --strict"),
    "audit": (_audit, "output --feed"),
    "ingest": (_ingest, "data_folder pairs output --feed --strict"),
    "features": (_features, "data_folder pairs output --feed --strict"),
    "run": (
        _run,
        "job tables output --keep --strict --preset --set --space --range --grid --vary --trials "
        "--concurrent-fits --batches --delivery",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratingflow", description="Predict star ratings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' accepts.")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; return 0 on success, 1 for bad input and 2 for bad arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_table_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratingflow").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (BadInputError, ChangedDeliveryError) as error:
        print(f"ratingflow: {error}", file=sys.stderr)
        return 1
    except (UsageError, FileExistsError, IsADirectoryError) as error:
        print(f"ratingflow: {error}", file=sys.stderr)
        return 2
    return 0
