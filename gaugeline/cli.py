"""Command-line interface: ``gaugeline JOB --option ...`` runs one job.

Options are derived from the job function's signature. Each field of a ``Topic`` or ``LineSource``
argument becomes a separate option, such as ``--topic-location`` and ``--topic-name``.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from pkgutil import resolve_name
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from gaugeline.jobs import archive, database, feeds, fleet, landed_log, stored, topics
from gaugeline.session import build_session
from gaugeline.streaming.runner import RunOptions

JOB_MODULES = (archive, database, feeds, fleet, landed_log, stored, topics)

_CONVERTERS = {
    int: int,
    float: float,
    Callable: resolve_name,
    Mapping: json.loads,
    tuple: json.loads,
}
_PLACEHOLDERS = {resolve_name: "MODULE:FUNCTION", json.loads: "JSON"}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "gaugeline",
) -> None:
    parsed_args = vars(build_parser(modules, program).parse_args(argv))
    job = discover_jobs(modules)[parsed_args["job"]]
    job(
        spark or build_session(parsed_args["job"]),
        **_collect_arguments(job, parsed_args),
    )


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Map command names to jobs: public functions that write their output and are annotated ``-> None``."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is None
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, program: str = "gaugeline"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, target: Callable, prefix: str = "", defaults=None
) -> None:
    for parameter in _parameters(target):
        param_type = parameter.annotation
        default = getattr(defaults, parameter.name, parameter.default)
        flag = "--" + (prefix + parameter.name).replace("_", "-")
        if is_dataclass(param_type):
            _add_arguments(parser, param_type, _argument_prefix(parameter), default)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = _get_converter(param_type)
            required = default is inspect.Parameter.empty
            parser.add_argument(
                flag,
                type=converter,
                default=default,
                required=required,
                metavar=_PLACEHOLDERS.get(converter),
                help=(
                    f"default: {default}"
                    if isinstance(default, str | int | float)
                    else None
                ),
            )


def _collect_arguments(target: Callable, parsed_args: dict, prefix: str = "") -> dict:
    kwargs = {}
    for parameter in _parameters(target):
        param_type = parameter.annotation
        if is_dataclass(param_type):
            kwargs[parameter.name] = param_type(
                **_collect_arguments(
                    param_type, parsed_args, _argument_prefix(parameter)
                )
            )
        else:
            kwargs[parameter.name] = parsed_args[prefix + parameter.name]
    return kwargs


def _parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _argument_prefix(parameter: inspect.Parameter) -> str:
    return "" if parameter.annotation is RunOptions else f"{parameter.name}_"


def _get_converter(param_type) -> Callable[[str], object]:
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    return _CONVERTERS.get(get_origin(param_type) or param_type, str)
