"""Command-line interface. Job options are generated from function signatures, so the two stay in sync."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyhouse.catalog import jobs, streams
from tallyhouse.plans.routine import ROUTINE_LOADS
from tallyhouse.session import build_session
from tallyhouse.sources.raw import SOURCES, SourceMismatch
from tallyhouse.sources.specs import ConstraintViolation
from tallyhouse.sources.tables import MissingSnapshot, Warehouse

_OPTION_TYPES = {"int": int, "float": float, "date": date.fromisoformat}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return all parameters except the first, which is the session or the warehouse."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_command(
    subparsers, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(function=function, handler=handler)
    return command


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        is_required = parameter.default is parameter.empty
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_OPTION_TYPES.get(parameter.annotation, str),
            required=is_required,
            default=None if is_required else parameter.default,
            help=(
                None
                if is_required or parameter.default is None
                else f"default: {parameter.default}"
            ),
        )


def _run_job(
    spark: SparkSession, function: Callable, output: str | None, **options
) -> None:
    result_df = function(spark, **options)
    if output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(output)


def _run_load(
    spark: SparkSession, function: Callable, warehouse_dir: str, **options
) -> None:
    function(Warehouse(spark, warehouse_dir), **options)


def _run_stream(
    spark: SparkSession,
    function: Callable,
    warehouse_dir: str,
    source_dir: str | None,
    **options,
) -> None:
    sources = {source.name: source for source in SOURCES}
    lookup_dfs = [
        sources[parameter.name].read(spark, source_dir)
        for parameter in _get_cli_parameters(function)
    ]
    function(Warehouse(spark, warehouse_dir), *lookup_dfs).start(
        **options
    ).awaitTermination()


def _build_parser(further_jobs: Sequence[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Build, load and query the warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    job_subparsers = subparsers.add_parser("run", help="Run a job.").add_subparsers(
        required=True, metavar="job"
    )
    for name, function in sorted(
        (jobs() | {job.__name__: job for job in further_jobs}).items()
    ):
        command = _add_command(job_subparsers, name, function, _run_job)
        _add_options(command, function)
        command.add_argument(
            "--output",
            help="a new folder for the result; without one, its first rows are shown",
        )

    for function in ROUTINE_LOADS:
        command = _add_command(
            subparsers, function.__name__.replace("_", "-"), function, _run_load
        )
        command.add_argument("--warehouse-dir", required=True)
        _add_options(command, function)

    stream_subparsers = subparsers.add_parser(
        "stream", help="Run a stream."
    ).add_subparsers(required=True, metavar="name")
    for name, function in sorted(streams().items()):
        command = _add_command(stream_subparsers, name, function, _run_stream)
        command.add_argument(
            "--landing-dir", required=True, help="where new Parquet files arrive"
        )
        command.add_argument("--warehouse-dir", required=True)
        command.add_argument(
            "--source-dir",
            required=bool(_get_cli_parameters(function)),
            help="where the lookup tables are",
        )
        command.add_argument(
            "--every",
            help="keep polling this often, as in '5 minutes'; else stop when done",
        )
        command.add_argument("--files-per-batch", type=int)
    return parser


def main(
    argv: Sequence[str] | None = None, further_jobs: Sequence[Callable] = ()
) -> None:
    """Run one command, with ``further_jobs`` as extra jobs. Invalid input exits with a one-line error and status 1."""
    options = vars(_build_parser(further_jobs).parse_args(argv))
    handler = options.pop("handler")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        handler(SparkSession.getActiveSession() or build_session(), **options)
    except (
        AnalysisException,
        SourceMismatch,
        ConstraintViolation,
        MissingSnapshot,
    ) as error:
        raise SystemExit(f"tallyhouse: {error}") from error
