"""Command-line interface for jobs, streams and reports. Exits with a non-zero code on failure."""

import argparse
import datetime as dt
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from tallylake import commands
from tallylake.deployment import Deployment, read_settings
from tallylake.errors import JobError
from tallylake.reports import snapshot_queries
from tallylake.session import build_session
from tallylake.streaming.runner import StreamRun

log = logging.getLogger("tallylake")

# Parameters that the CLI injects itself, so they are not exposed as options.
_INJECTED_PARAMS = ("env", "run", "spark", "snapshot", "layout")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(args.log_level)
    try:
        settings = _settings(args)
        spark = build_session(
            f"tallylake {args.command}", args.master, settings.get("spark")
        )
        args.handler(Deployment(spark, settings), args)
    except JobError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each command's options and help text from its function."""
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in commands.JOBS.items():
        _add_command(subparsers, name, job, _run_job)

    stream_subparsers = _add_group(
        subparsers, "stream", "Keep a table current as data arrives."
    )
    for name, stream in commands.STREAMS.items():
        _add_options(
            _add_command(stream_subparsers, name, stream, _run_stream), StreamRun
        )

    report_subparsers = _add_group(
        subparsers, "report", "Run a check, report or model, or rehearse a job."
    )
    for name, query in snapshot_queries().items():
        report_parser = _add_command(report_subparsers, name, query, _run_report)
        report_parser.add_argument(
            "--snapshot", help="a folder of exported tables; default: live tables"
        )
        report_parser.add_argument(
            "--output", help="a new Parquet folder; default: show the first rows"
        )
    return parser


def _run_job(env: Deployment, args: argparse.Namespace) -> None:
    print(json.dumps(_call_with_args(args.function, args, env)))


def _run_stream(env: Deployment, args: argparse.Namespace) -> None:
    _call_with_args(
        args.function, args, env, _call_with_args(StreamRun, args)
    ).awaitTermination()


def _run_report(env: Deployment, args: argparse.Namespace) -> None:
    query = args.function
    if "layout" in inspect.signature(query).parameters:
        query = partial(query, layout=env.layout)
    report_df = _call_with_args(query, args, env.spark, args.snapshot or env.snapshot())
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=40)


def _settings(args: argparse.Namespace) -> dict[str, Any]:
    settings = read_settings(args.config) if args.config else {}
    overrides = {
        "store": args.store,
        "lake": args.lake,
        "brands": dict(args.brand),
        "tables": settings.get("tables", {}) | dict(args.table),
    }
    return settings | {name: value for name, value in overrides.items() if value}


def _add_group(subparsers, name: str, summary: str):
    parser = subparsers.add_parser(name, help=summary, description=summary)
    return parser.add_subparsers(required=True, metavar="NAME")


def _add_command(
    subparsers, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(function).partition("\n")[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(function=function, handler=handler)
    env_group = parser.add_argument_group("environment")
    env_group.add_argument(
        "--config", help="a TOML file of settings, which the options override"
    )
    env_group.add_argument("--store", help="the root of the file store")
    env_group.add_argument("--lake", help="the root of bronze and silver")
    kv_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    env_group.add_argument(
        "--brand", metavar="SHEET=FOLDER", help="brands in load order", **kv_kwargs
    )
    env_group.add_argument(
        "--table", metavar="NAME=PLACE", help="gold, a dimension, ...", **kv_kwargs
    )
    env_group.add_argument(
        "--master", help="a Spark master such as local[*]; default: as submitted"
    )
    env_group.add_argument(
        "--log-level", default="INFO", choices=["INFO", "WARNING", "ERROR"]
    )
    _add_options(parser, function)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        if parameter.annotation is bool:
            kwargs = {"action": "store_true"}
        elif parameter.default is parameter.empty or _has_example_default(parameter):
            kwargs = {"type": _get_type_parser(parameter.annotation), "required": True}
        else:
            kwargs = {
                "type": _get_type_parser(parameter.annotation),
                "default": parameter.default,
            }
        help_text = commands.OPTION_HELP.get(parameter.name, "")
        if kwargs.get("default"):
            help_text += " (default: %(default)s)"
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), help=help_text, **kwargs
        )


def _has_example_default(parameter: inspect.Parameter) -> bool:
    """Check if the default is a hard-coded date or country, which live reports must not use."""
    values = (
        parameter.default
        if isinstance(parameter.default, tuple)
        else [parameter.default]
    )
    is_country = parameter.name == "country" and parameter.default is not None
    return is_country or any(isinstance(value, dt.date) for value in values)


def _get_type_parser(annotation: Any) -> Callable[[str], Any]:
    """Return the parser for a type annotation. Dates use ISO format; lists are comma-separated."""
    if isinstance(annotation, types.UnionType):
        return _get_type_parser(typing.get_args(annotation)[0])
    if typing.get_origin(annotation):
        parse_item = _get_type_parser(typing.get_args(annotation)[0])
        return lambda text: tuple(map(parse_item, text.split(",")))
    return annotation.fromisoformat if issubclass(annotation, dt.date) else annotation


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter for parameter in parameters if parameter.name not in _INJECTED_PARAMS
    ]


def _call_with_args(
    function: Callable, args: argparse.Namespace, *injected_args: Any
) -> Any:
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_cli_parameters(function)
    }
    return function(*injected_args, **options)
