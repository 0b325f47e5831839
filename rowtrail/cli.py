"""Command-line interface. Each job is a subcommand, and its keyword-only parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from types import NoneType, UnionType
from typing import Any

from rowtrail.plans import all_jobs
from rowtrail.session import build_session
from rowtrail.sources.files import FileSystem


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job, then show the first rows of its result or write the full result as Parquet."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job, data_dir, result_dir, show_limit = (
        options.pop(name) for name in ("job", "data_dir", "result_dir", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rowtrail").setLevel(logging.INFO)
    spark = build_session()
    if result_dir and FileSystem(spark, result_dir).exists(result_dir):
        parser.exit(1, f"rowtrail: error: {result_dir} exists already\n")
    try:
        result = job(spark, data_dir, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"rowtrail: error: {error}\n")
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(show_limit, truncate=60)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowtrail",
        description="Table changes, audit history and recovery on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or all_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description.replace("`", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="folders of exports or of earlier output, separated by commas",
        )
        subparser.add_argument(
            "--result-dir", help="write the returned rows to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="otherwise, show this many of them",
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                # Require output_dir, otherwise the job would publish its tables to a temporary directory.
                required = (
                    parameter.default is parameter.empty
                    or parameter.name == "output_dir"
                )
                subparser.add_argument(
                    flag,
                    default=argparse.SUPPRESS,
                    required=required,
                    **_get_argument_options(parameter),
                )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type, default = parameter.annotation, (
        None if parameter.default is parameter.empty else parameter.default
    )
    if arg_type is bool:
        return {"action": "store_true"}
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in typing.get_args(arg_type) if member is not NoneType
        )
    if arg_type == Sequence[Mapping]:
        return {
            "type": _load_json_file,
            "metavar": "JSON_FILE",
            "help": "a file that holds a list of JSON objects",
        }
    if typing.get_origin(arg_type) is Sequence:
        return {
            **_get_scalar_options(
                typing.get_args(arg_type)[0], ", ".join(map(str, default)) or None
            ),
            "nargs": "+",
        }
    return _get_scalar_options(arg_type, default)


def _get_scalar_options(
    arg_type: Callable[[str], Any], default: object
) -> dict[str, Any]:
    converter, metavar = {
        datetime: (_parse_datetime, "TIME|now"),
        timedelta: (_parse_seconds, "SECONDS"),
    }.get(arg_type, (arg_type, None))
    return {
        "type": converter,
        "metavar": metavar,
        "help": None if default is None else f"default: {default}",
    }


def _parse_datetime(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _load_json_file(path: str) -> Any:
    return json.loads(Path(path).read_text(encoding="utf-8"))
