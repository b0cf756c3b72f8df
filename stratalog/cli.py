"""Run one of the built-in queries from the command line."""

import argparse
import inspect
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stratalog.operators.schemas import diff_across_schemas
from stratalog.operators.snapshots import snapshot_diff
from stratalog.plans import (
    branches,
    commits,
    estimates,
    files,
    history,
    snapshots,
    storage,
    streams,
)
from stratalog.session import build_session

_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}

# Explicit argparse settings for parameters that can't be inferred from their name and default value.
_ARGUMENT_SPECS = {
    "data_dir": {"help": "the folder that holds the tables"},
    "keys": {"nargs": "+", "required": True, "help": "the columns that identify a row"},
    "migrate": {
        "nargs": "*",
        "metavar": "OLD=NEW",
        "help": "allow other columns, and these renames",
    },
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `stratalog.plans` modules, keyed by name."""
    return {
        name: function
        for module in (
            snapshots,
            history,
            branches,
            storage,
            streams,
            estimates,
            commits,
            files,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def diff(
    spark: SparkSession,
    old: str,
    new: str,
    *,
    keys: list[str],
    migrate: list[str] | None = None,
) -> DataFrame:
    """Find the rows that were added, changed or removed between two Parquet tables."""
    dfs = spark.read.parquet(old), spark.read.parquet(new)
    if migrate is None:
        return snapshot_diff(*dfs, keys)
    return diff_across_schemas(
        *dfs, keys, dict(rename.split("=", 1) for rename in migrate)
    )


def build_parser(
    program: str, description: str, queries: Iterable[Callable[..., DataFrame]]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query.

    Each query parameter after the SparkSession becomes an argument. Keyword-only parameters become options.
    """
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else a few rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        _, *parameters = inspect.signature(query).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **_ARGUMENT_SPECS.get(parameter.name, {}))
        return
    default = parameter.default
    inferred_spec = {
        "type": _PARSERS.get(type(default), str),
        "default": default,
        "help": f"default: {default}",
    }
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **_ARGUMENT_SPECS.get(parameter.name, inferred_spec),
    )


def run(parser: argparse.ArgumentParser, argv: list[str] | None) -> None:
    """Run the selected query and write or show its result."""
    options = vars(parser.parse_args(argv))
    query, master, output_path = (
        options.pop(option) for option in ("query", "master", "output")
    )
    result_df = query(build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def main(argv: list[str] | None = None) -> None:
    run(build_parser("stratalog", __doc__, [diff, *discover_queries().values()]), argv)
