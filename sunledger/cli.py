"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import fields
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from sunledger.catalog import jobs
from sunledger.session import build_session
from sunledger.sources.database import DatabaseConfig
from sunledger.sources.published import store
from sunledger.streaming.runner import Feed

# Read credentials from the environment to keep them out of process listings and shell history.
_CREDENTIAL_ENV_VARS = {
    "user": "SUNLEDGER_DB_USER",
    "password": "SUNLEDGER_DB_PASSWORD",
}
_SECRET_ENV_VAR = "SUNLEDGER_SECRET"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write or display its result."""
    job_args = vars(build_parser().parse_args(argv))
    job_name, master, result_dir = (
        job_args.pop(name, None) for name in ("job", "master", "result")
    )
    if feed_options := {
        field.name: job_args.pop(field.name)
        for field in fields(Feed)
        if field.name in job_args
    }:
        job_args["feed"] = Feed(**feed_options)
    if "database" in job_args:
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        job_args["database"] = DatabaseConfig(job_args["database"], credentials)
    if "secret" in inspect.signature(jobs()[job_name]).parameters:
        if _SECRET_ENV_VAR not in os.environ:
            raise SystemExit(
                f"{job_name} takes its secret from the variable {_SECRET_ENV_VAR}"
            )
        job_args["secret"] = os.environ[_SECRET_ENV_VAR]
    if job_args.get("installations") == [None]:
        job_args["installations"] = None

    result_df = jobs()[job_name](build_session(master), **job_args)
    if result_dir:
        store(result_df, result_dir)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="sunledger", description="Energy-credit statements and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog="The value 'none' turns an optional parameter off.",
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name != "secret":
                _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="folder to publish the returned rows in; without it, a few are shown",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not that of spark-submit"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    arg_type = _first_union_type(parameter.annotation)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.name == "output":
        parser.add_argument(
            option, help="folder for the job's tables; give it again to rerun or resume"
        )
    elif arg_type is Feed:
        parser.add_argument(
            "--feed",
            dest="folder",
            help="folder in which rows land; without it, history is replayed",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help=f"default: {Feed.files_per_batch}"
        )
        parser.add_argument(
            "--replay-batches",
            type=int,
            help="also take in the stored table, in this many batches",
        )
        parser.add_argument(
            "--every",
            help="keep running, and look for rows at this interval, such as '1 minute'",
        )
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif get_origin(arg_type) is Mapping:
        parser.add_argument(
            option,
            type=json.loads,
            help=f"a JSON object; default: {json.dumps(parameter.default)}",
        )
    elif get_origin(arg_type) in (Collection, Sequence):
        default = " ".join(map(str, parameter.default or [None]))
        parser.add_argument(
            option,
            nargs="+",
            type=_get_value_parser(get_args(arg_type)[0]),
            help=f"default: {default}",
        )
    else:
        parser.add_argument(
            option,
            type=_get_value_parser(arg_type),
            help=f"default: {parameter.default}",
        )


def _first_union_type(annotation: type) -> type:
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _get_value_parser(annotation: type) -> Callable[[str], object]:
    value_type = _first_union_type(annotation)

    def parse_value(text: str) -> object:
        if text == "none":
            return None
        return date.fromisoformat(text) if value_type is date else value_type(text)

    return parse_value
