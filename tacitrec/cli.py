"""Command-line interface with one subcommand per job. Run ``python -m tacitrec --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tacitrec.functions.randomness import DEFAULT_SEED
from tacitrec.jobs import evaluation, loading, recommendations, training
from tacitrec.operators.least_squares import AlsSettings
from tacitrec.runtime import files
from tacitrec.runtime.session import start_session
from tacitrec.sources import feeds
from tacitrec.sources.ingest import MalformedLinesError
from tacitrec.sources.tables import publish

_SETTINGS_FORMAT = "RANK,ITERATIONS,REG_PARAM,ALPHA"

_PATHS = {
    "view_counts": "tab-separated lines of user, video, view count and seconds watched",
    "ratings": "tab-separated lines of user, video, strength and one more field",
    "watch_time": "tab-separated lines of user, video and minutes watched",
    "clip_counts": "comma-separated lines of user, clip and play count",
    "play_counts": "space-separated lines of user, artist and play count",
    "titles": "tab-separated lines of video or clip and title",
    "names": "lines of artist, a tab and the name",
    "aliases": "tab-separated lines of misspelled and canonical artist",
    "export": "the lines of an export",
    "data_dir": "folder that holds the tables of a dataset",
    "model_folder": "folder for the model",
    "output": "folder for the job's tables",
}


def _settings(text: str) -> AlsSettings:
    try:
        rank, iterations, reg_param, alpha = text.split(",")
        return AlsSettings(int(rank), int(iterations), float(reg_param), float(alpha))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected {_SETTINGS_FORMAT}: {error}"
        ) from error


def _feed(name: str) -> feeds.Feed:
    if name not in feeds.FEEDS_BY_NAME:
        raise argparse.ArgumentTypeError(f"no export format is called {name}")
    return feeds.FEEDS_BY_NAME[name]


def _query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tacitrec.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"tacitrec.plans has no query {name}"
        ) from error


def run_query(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str, output: str
) -> DataFrame:
    """Run a named query on a dataset and publish its ``result``, resuming if supported."""
    is_resumable = "output" in inspect.signature(query).parameters
    result = query(spark, data_dir, output) if is_resumable else query(spark, data_dir)
    return publish(result, files.join(output, "result"))


_OPTIONS = {
    "feed": {
        "type": _feed,
        "required": True,
        "help": f"one of {', '.join(feeds.FEEDS_BY_NAME)}",
    },
    "query": {"type": _query, "required": True, "help": "such as related.also_watched"},
    "user_ids": {"type": int, "nargs": "+", "help": "report on these users only"},
    "how_many": {"type": int, "help": "length of each user's list"},
    "settings": {
        "type": _settings,
        "metavar": _SETTINGS_FORMAT,
        "help": "model settings",
    },
    "candidates": {
        "type": _settings,
        "nargs": "+",
        "metavar": _SETTINGS_FORMAT,
        "help": "model settings to choose from",
    },
    "further_settings": {
        "type": _settings,
        "nargs": "+",
        "metavar": _SETTINGS_FORMAT,
        "help": "model settings to compare with the usual ones",
    },
    "seed": {"type": int, "help": f"fixes all random choices (default {DEFAULT_SEED})"},
    "strict": {
        "action": "store_true",
        "help": "fail if any line has to be quarantined",
    },
}

JOBS: dict[str, Callable[..., DataFrame]] = {
    "check-export": loading.check_export,
    "load-export": loading.load_export,
    "load-aliases": loading.load_aliases,
    "recommend-videos": recommendations.recommend_videos,
    "recommend-clips": recommendations.recommend_clips,
    "recommend-artists": recommendations.recommend_artists,
    "list-music-history": recommendations.list_music_history,
    "tune-video-model": evaluation.tune_video_model,
    "evaluate-watch-time-model": evaluation.evaluate_watch_time_model,
    "tune-refit-recommend": evaluation.tune_refit_recommend,
    "train-and-save": training.train_and_save,
    "run-query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tacitrec", description="Recommendations from implicit feedback, on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters)[1:]:
            flag = "--" + parameter.replace("_", "-")
            if parameter in _PATHS:
                subparser.add_argument(
                    flag, required=True, metavar="PATH", help=_PATHS[parameter]
                )
            else:
                subparser.add_argument(flag, **_OPTIONS[parameter])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and show the first rows of its main table."""
    parser = build_parser()
    job_kwargs = vars(parser.parse_args(argv))
    job = job_kwargs.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tacitrec").setLevel(logging.INFO)
    try:
        result = job(start_session(f"tacitrec {job.__name__}"), **job_kwargs)
    except (MalformedLinesError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    sort_cols = ["place"] if "place" in result.columns else result.columns[:2]
    result.orderBy(*sort_cols).show(truncate=60)
