"""Command-line interface: ``python -m tillbook JOB ...`` runs any job in `tillbook.plans`.

CLI arguments are generated from the job's signature, and help text from its docstring.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import threading
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook import plans
from tillbook.schema import Schema
from tillbook.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

_ARGUMENT_PARSERS = {date: date.fromisoformat, Schema: Schema.from_file}


def discover_jobs() -> Jobs:
    """Return the public functions defined in the `tillbook.plans` modules, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `offered` (default: `discover_jobs()`)."""
    parser_description = None if offered else plans.__doc__
    parser = argparse.ArgumentParser(prog="tillbook", description=parser_description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted((offered or discover_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run a job and either write its result to Parquet or print the first rows."""
    arguments = vars(build_parser(offered).parse_args(argv))
    job = (offered or discover_jobs())[arguments.pop("job")]
    output_path = arguments.pop("output")
    logging.basicConfig(format="[%(asctime)s] %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)

    spark = build_session()
    if arguments.get("every"):
        _stop_streams_on_signal(spark)
    result_df = job(spark, **arguments)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _stop_streams_on_signal(spark: SparkSession) -> None:
    def stop_streams() -> None:
        for query in spark.streams.active:
            query.stop()

    # The main thread is blocked on a JVM call and can't make another, so use a separate thread.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: threading.Thread(target=stop_streams).start())


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, options = parameter.annotation, {}
    if isinstance(arg_type, types.UnionType):
        arg_type, _ = typing.get_args(arg_type)
    if typing.get_origin(arg_type) is Sequence:
        (arg_type,), options = typing.get_args(arg_type), {"nargs": "+"}
    options["type"] = _ARGUMENT_PARSERS.get(arg_type, arg_type)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
        return
    if not isinstance(parameter.default, Schema | None):
        options["help"] = f"default: {parameter.default}"
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, default=parameter.default, **options)
