"""Command-line interface: ``python -m coplay``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from coplay import queries
from coplay.plans.models import build_all_models
from coplay.plans.study import run_study, run_study_from_files
from coplay.session import build_session
from coplay.settings import (
    HOLDOUT_FRACTION,
    MAX_HOLDOUT_USERS,
    RANDOM_SEED,
    ModelSettings,
)
from coplay.sources.warehouse import Warehouse


def get_module_queries(
    module: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``module`` that take ``(spark, data_dir)``, keyed by name."""
    queries_by_name = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        is_local_public = (
            function.__module__ == module.__name__ and not name.startswith("_")
        )
        if is_local_public and list(inspect.signature(function).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            queries_by_name[name] = function
    return queries_by_name


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in :mod:`coplay.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        queries_by_name |= get_module_queries(importlib.import_module(module_info.name))
    return dict(sorted(queries_by_name.items()))


def _build_parser() -> argparse.ArgumentParser:
    defaults = ModelSettings()
    job_options = argparse.ArgumentParser(add_help=False)
    job_options.add_argument(
        "--warehouse", required=True, help="folder that receives the tables"
    )
    job_options.add_argument("--database", help="name of the Spark database for them")
    job_options.add_argument(
        "-k", type=int, default=defaults.k, help="entries per list"
    )
    job_options.add_argument(
        "--factor", type=float, default=defaults.factor, help="NB threshold factor"
    )
    plays_options = argparse.ArgumentParser(add_help=False)
    plays_options.add_argument(
        "--plays", required=True, help="Parquet table of user_id, item_id, play_count"
    )
    mining_options = argparse.ArgumentParser(add_help=False)
    mining_options.add_argument(
        "--min-support", type=float, default=defaults.min_support
    )
    mining_options.add_argument(
        "--min-confidence", type=float, default=defaults.min_confidence
    )

    parser = argparse.ArgumentParser(
        prog="coplay", description="Item-to-item recommendation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    build_parser = subparsers.add_parser(
        "build",
        parents=[job_options, plays_options],
        help="build and store the three production models",
    )
    build_parser.add_argument(
        "--rules", required=True, help="folder of comma-separated rule files"
    )

    study_parser = subparsers.add_parser(
        "study",
        parents=[job_options, plays_options, mining_options],
        help="compare the three models on a panel",
    )
    study_parser.add_argument(
        "--panel", required=True, help="Parquet table of the user_id to hold out"
    )
    study_parser.add_argument(
        "--delivery", help="folder of tab-separated files with further plays"
    )

    files_parser = subparsers.add_parser(
        "study-files",
        parents=[job_options, mining_options],
        help="load play files, draw a panel and compare",
    )
    files_parser.add_argument(
        "--files", required=True, help="folder of tab-separated play files"
    )
    files_parser.add_argument(
        "--fraction",
        type=float,
        default=HOLDOUT_FRACTION,
        help="share of the users to hold out",
    )
    files_parser.add_argument(
        "--max-users",
        type=int,
        default=MAX_HOLDOUT_USERS,
        help="most users to hold out",
    )
    files_parser.add_argument(
        "--seed", type=int, default=RANDOM_SEED, help="seed for drawing them"
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the command list"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the Parquet tables"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are printed",
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return

    spark = build_session(f"coplay {args.command}")
    if args.command == "query":
        result = discover_queries()[args.name](spark, args.data)
        if args.output:
            result.write.parquet(args.output)
            return
    elif args.command == "build":
        warehouse = Warehouse(spark, args.warehouse, args.database)
        result = build_all_models(
            warehouse, args.plays, args.rules, args.k, args.factor
        )
    else:
        warehouse = Warehouse(spark, args.warehouse, args.database)
        settings = ModelSettings(
            args.k, args.factor, args.min_support, args.min_confidence
        )
        if args.command == "study":
            result = run_study(
                warehouse, args.plays, args.panel, args.delivery, settings
            )
        else:
            result = run_study_from_files(
                warehouse,
                args.files,
                settings,
                args.fraction,
                args.max_users,
                args.seed,
            )
    result.show(truncate=False)
