"""Command-line interface for running batch jobs, streaming jobs and individual queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyfit import plans
from tallyfit.plans.houses.champion import house_champion_job
from tallyfit.plans.houses.loading import load_sale_files
from tallyfit.plans.houses.price_job import run_house_price_job
from tallyfit.plans.houses.report import house_exploration_report
from tallyfit.plans.houses.scoring import save_price_model
from tallyfit.plans.ratings.dataset import build_rating_dataset
from tallyfit.plans.ratings.loading import load_movie_file, load_rating_files
from tallyfit.plans.ratings.model_job import run_rating_model_job
from tallyfit.plans.ratings.report import rating_exploration_report, report_working_set
from tallyfit.plans.ratings.scoring import save_rating_model
from tallyfit.plans.ratings.upkeep import merge_catalogue_delivery, merge_feed_delivery
from tallyfit.session import get_session
from tallyfit.sources.csv_tables import load_csv_files
from tallyfit.streaming import houses, ratings
from tallyfit.streaming.running import Pace

# Each command's options are derived from its function's signature.
COMMANDS: dict[str, Callable] = {
    "load-ratings": load_rating_files,
    "load-movies": load_movie_file,
    "load-sales": load_sale_files,
    "load-csv": load_csv_files,
    "rating-report": rating_exploration_report,
    "working-set-report": report_working_set,
    "house-report": house_exploration_report,
    "rating-dataset": build_rating_dataset,
    "rating-model-job": run_rating_model_job,
    "house-price-job": run_house_price_job,
    "house-champion-job": house_champion_job,
    "merge-catalogue": merge_catalogue_delivery,
    "merge-feed": merge_feed_delivery,
    "save-rating-model": save_rating_model,
    "save-price-model": save_price_model,
    "stream-rating-ingest": ratings.start_rating_ingest,
    "stream-movie-effects": ratings.start_movie_effects,
    "stream-genre-stats": ratings.start_genre_stats,
    "stream-rating-errors": ratings.start_error_monitor,
    "stream-house-scoring": houses.start_house_scoring,
    "stream-price-model": houses.start_price_model_refresh,
}
PREVIEW_ROWS = 20
_NUMBER_TYPES = {"int": int, "float": float}


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find public :mod:`tallyfit.plans` functions that build a DataFrame from a data directory."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        queries |= get_module_queries(importlib.import_module(module.name))
    return dict(sorted(queries.items()))


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(name, function)
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a query by name. Use the 'queries' command to list the available names."""
    query = find_queries().get(name)
    if query is None:
        raise SystemExit(f"no such query: {name}")
    return query_result(spark, query, data_dir, output)


def query_result(
    spark: SparkSession,
    query: Callable[..., DataFrame],
    data_dir: str,
    output: str | None,
) -> DataFrame:
    """Run a query and return its result.

    A query that accepts ``output`` writes its own tables there. For any other query, the result is
    written to ``output`` as Parquet if a path is given.
    """
    if "output" in inspect.signature(query).parameters:
        return query(spark, data_dir, output)
    result_df = query(spark, data_dir)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def list_queries() -> None:
    """List the available queries with a one-line description of each."""
    for name, query in find_queries().items():
        print(f"{name}: {_get_help_text(query)}")


def build_parser(
    prog: str, functions: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function and an option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(prog=prog)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in functions.items():
        description = inspect.getdoc(function).replace("``", "")
        summary = _get_help_text(function).replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    functions = {**COMMANDS, "query": run_query, "queries": list_queries}
    run_command(**vars(build_parser("tallyfit", functions).parse_args(argv)))


def run_command(function: Callable, **options: object) -> None:
    """Call a command with its parsed options, then show its result or await its streaming query."""
    if not options:
        function()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    spark = get_session()
    if "every" in options:
        batch_option_names = ("every", "files_per_batch", "keep_snapshots")
        options["pace"] = Pace(
            **{name: options.pop(name) for name in batch_option_names}
        )
    if "movies" in options:
        options["movies"] = spark.read.parquet(options["movies"])
    result = function(spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(PREVIEW_ROWS)


def _is_query(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    has_query_params = required_params == ["spark", "data_dir"]
    return (
        has_query_params
        and signature.return_annotation == "DataFrame"
        and not name.startswith("_")
    )


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = _NUMBER_TYPES.get(parameter.annotation, str)
    if parameter.name == "pace":
        parser.add_argument(
            "--every", help="such as '1 minute'; by default stop once caught up"
        )
        parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
        parser.add_argument("--keep-snapshots", type=int, default=Pace.keep_snapshots)
    elif parameter.annotation == "bool":
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(flag, type=arg_type, default=parameter.default)
