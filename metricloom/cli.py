"""Run any job from the command line: `python -m metricloom <job> <source> [options]`.

CLI options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, fields, is_dataclass
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from metricloom.functions.dates import DateRange
from metricloom.plans import (
    activity,
    audience,
    feed_experiment,
    forecasts,
    hypotheses,
    marketplace,
    monitoring,
    quality,
    rankings,
    reports,
    school,
    splits,
    warehouse,
)
from metricloom.session import build_session
from metricloom.streaming import feed, roster, slots

_JOB_MODULES = (
    warehouse,
    activity,
    reports,
    audience,
    monitoring,
    splits,
    feed_experiment,
    school,
    quality,
    marketplace,
    hypotheses,
    rankings,
    forecasts,
    feed,
    slots,
    roster,
)

_VALUE_FORMATS = """\
Dates are 2025-05-22, times 2025-05-22T19:05, and ranges 2025-03-28..2025-04-03 (or ..2025-04-03).
Lists are 1,2 and named values are 'adv=2025-04-10;flashmob=2025-04-11..2025-04-17'."""


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions whose first parameters are `spark` and `source`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def parse_value(text: str, annotation: object) -> object:
    """Parse a command-line value as the annotated type."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if isinstance(annotation, UnionType):
        return parse_value(text, type_args[0])
    if origin is tuple:
        return tuple(
            parse_value(item, type_args[0]) for item in text.split(",") if item
        )
    if origin is Mapping:
        pairs = (item.split("=", 1) for item in text.split(";") if item)
        return {name: parse_value(value, type_args[1]) for name, value in pairs}
    if annotation is DateRange:
        start, _, end = text.partition("..")
        start_date = date.fromisoformat(start) if start else None
        return DateRange(start_date, date.fromisoformat(end or text))
    if is_dataclass(annotation):
        types = {field.name: field.type for field in fields(annotation)}
        values = parse_value(text, Mapping[str, str])
        return annotation(
            **{name: types.get(name, str)(value) for name, value in values.items()}
        )
    if annotation in (date, datetime):
        return annotation.fromisoformat(text)
    return annotation(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="metricloom", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog=_VALUE_FORMATS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="a folder of Parquet tables, or catalog:<database>"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result; else its head is shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    def value(text: str) -> object:
        return parse_value(text, parameter.annotation)

    required = parameter.default is parameter.empty
    has_default = not required and parameter.default is not None
    is_flag = parameter.annotation is bool
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required,
        default=argparse.SUPPRESS,
        help=f"default: {format_value(parameter.default)}" if has_default else None,
        **({"action": argparse.BooleanOptionalAction} if is_flag else {"type": value}),
    )


def format_value(value: object) -> str:
    """Serialize `value` in the format accepted by `parse_value`."""
    if is_dataclass(value) and not isinstance(value, DateRange):
        return format_value(asdict(value))
    if isinstance(value, tuple):
        return ",".join(map(format_value, value))
    if isinstance(value, Mapping):
        return ";".join(f"{name}={format_value(item)}" for name, item in value.items())
    return str(value)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name, source, save_path = (options.pop(key) for key in ("job", "source", "save"))
    result = discover_jobs()[name](
        build_session(f"metricloom {name}"), source, **options
    )
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(50, truncate=False)
