"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import pkgutil
import re
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirline.commands import BOUNDED_INPUTS, COMMANDS, INPUTS
from weirline.jobs import all_queries
from weirline.jobs.cells.tabulating import CellColumn
from weirline.session import build_session
from weirline.sinks import Sink
from weirline.sinks.table import read_table
from weirline.sources.locate import FORMATS, Source
from weirline.sources.topics import StartPosition
from weirline.streaming.run import Run
from weirline.streaming.stateful import read_state

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``5s``, ``10m``, ``1h`` or ``2d``."""
    match = re.fullmatch(rf"(-?\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def start_position(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else instant(text)


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def cell_column(text: str) -> CellColumn:
    match = re.fullmatch(r"(\w+)=([^:]+):(.*):(\w+)", text)
    if not match:
        raise ValueError(text)
    return CellColumn(*match.groups())


def sink(text: str) -> Sink:
    """Create a sink by calling the factory specified as ``module:function``."""
    return pkgutil.resolve_name(text)()


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    timedelta: {"type": duration},
    timedelta | None: {"type": duration},
    datetime: {"type": instant},
    StartPosition: {"type": start_position, "metavar": "earliest|latest|TIME"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[CellColumn]: {
        "type": cell_column,
        "nargs": "+",
        "metavar": "NAME=FAMILY:CELL:TYPE",
    },
    Sequence[Sink]: {"type": sink, "nargs": "+", "metavar": "MODULE:FUNCTION"},
}
_INPUT_TYPES = (DataFrame, Source, Source | None)


def query(spark: SparkSession, *, name: str, data: str) -> DataFrame:
    """Run a built-in query against a directory of tables."""
    queries = all_queries()
    if name not in queries:
        descriptions = (
            f"  {key}: {inspect.getdoc(queries[key])}" for key in sorted(queries)
        )
        raise SystemExit(
            "\n".join([f"There is no query {name}. The queries are:", *descriptions])
        )
    return queries[name](spark, data)


def export_table(spark: SparkSession, *, path: str) -> DataFrame:
    """Read the current rows of a table maintained by a job."""
    return read_table(spark, path)


def export_state(spark: SparkSession, *, path: str) -> DataFrame:
    """Read the Spark state store from a job's checkpoint directory."""
    return read_state(spark, path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="weirline", description="Event-stream jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in (query, export_table, export_state, *COMMANDS):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            _add_options(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new Parquet folder (default: show a preview)"
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    required = parameter.default is parameter.empty
    if parameter.annotation in _INPUT_TYPES:
        pair_kwargs = {"type": setting, "action": "append", "default": []}
        parser.add_argument(
            flag, required=required, help="a path, topic, table or host:port"
        )
        parser.add_argument(f"{flag}-format", choices=FORMATS, default="parquet")
        parser.add_argument(
            f"{flag}-option", metavar="NAME=VALUE", help="reader option", **pair_kwargs
        )
        parser.add_argument(
            f"{flag}-column", metavar="OURS=STORED", help="column name", **pair_kwargs
        )
        parser.add_argument(
            f"{flag}-start",
            default="earliest",
            **_ARGPARSE_KWARGS_BY_TYPE[StartPosition],
        )
    elif parameter.annotation is Run:
        parser.add_argument(
            "--checkpoint", required=True, help="the folder to resume from"
        )
        parser.add_argument(
            "--interval", type=duration, help="keep running, polling this often"
        )
        for name, arg_type in (("time_bucket", duration), ("key_buckets", int)):
            option = parser.add_argument(f"--{name.replace('_', '-')}", type=arg_type)
            option.default = getattr(Run, name)
            option.help = f"how the job's tables are cut (default: {_format_default(option.default)})"
    elif parameter.annotation is not SparkSession:
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
        option = parser.add_argument(flag, required=required, **type_kwargs)
        if not required:
            option.default, option.help = (
                parameter.default,
                f"default: {_format_default(parameter.default)}",
            )


def _format_default(default: Any) -> str:
    """Format a default value in command-line syntax."""
    if isinstance(default, timedelta):
        return f"{default.total_seconds():g}s"
    values = default if isinstance(default, tuple) else [default]
    return " ".join(str(value) for value in values if value is not None) or "none"


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: dict[str, Any]
) -> Any:
    name = parameter.name
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is Run:
        return Run(*(args[field.name] for field in fields(Run)))
    if parameter.annotation not in _INPUT_TYPES or args[name] is None:
        return args[name]
    options = dict(args[f"{name}_option"])
    columns = dict(args[f"{name}_column"])
    source = Source(
        args[name], args[f"{name}_format"], options, columns, args[f"{name}_start"]
    )
    if parameter.annotation is not DataFrame:
        return source
    if "checkpoint" in args and name not in BOUNDED_INPUTS:
        return source.stream(spark, INPUTS[name], args["checkpoint"])
    return source.read(spark, INPUTS[name])


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, then await its streaming query or write or show its result."""
    job, args = options.job, vars(options)
    parameters = inspect.signature(job).parameters.values()
    result = job(
        **{param.name: _resolve_argument(spark, param, args) for param in parameters}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.get("output"):
        result.write.parquet(args["output"])
    elif result is not None and not args.get("echo"):
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    run_command(build_session(f"weirline {options.job.__name__}"), options)
