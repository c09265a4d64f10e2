"""Command-line interface: ``python -m snagmill JOB --data FOLDER [--output FOLDER] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
import os
import pkgutil
import warnings
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from snagmill import plans
from snagmill.plans.inputs import DEFAULT_POLICY
from snagmill.runtime import scratch_scope
from snagmill.session import build_session
from snagmill.sources.store import Store
from snagmill.streaming.sinks import Pace

PEPPER_ENV_VAR = "SNAGMILL_PEPPER"

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public functions in `snagmill.plans` whose first parameters are (spark, data), keyed by name."""
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(available_jobs: dict[str, Job]) -> argparse.ArgumentParser:
    help_lines = [
        f"  {name:32}{job.__doc__.splitlines()[0]}"
        for name, job in sorted(available_jobs.items())
    ]
    parser = argparse.ArgumentParser(
        prog="snagmill",
        epilog="\n".join(["jobs:", *help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available_jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the source tables")
    parser.add_argument(
        "--output", help="folder for all outputs; without it the result is only shown"
    )
    parser.add_argument(
        "--set",
        action="append",
        type=_setting,
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--origin",
        default=DEFAULT_POLICY.origin,
        help="address of the site that form posts come from",
    )
    parser.add_argument(
        "--every", help="keep a stream running at this interval, such as '30 seconds'"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files in one micro-batch of a stream",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    available_jobs = jobs()
    parser = _build_parser(available_jobs)
    args = parser.parse_args(argv)
    job = available_jobs[args.job]
    job_params = list(inspect.signature(job).parameters)[2:]
    unknown_params = [name for name, _ in args.set if name not in job_params]
    if unknown_params:
        parser.error(
            f"{args.job} has no parameter {unknown_params[0]}; it takes: {', '.join(job_params) or 'none'}"
        )
    if "policy" in job_params and PEPPER_ENV_VAR not in os.environ:
        warnings.warn(
            f"{PEPPER_ENV_VAR} is not set, so hashes use the public example pepper",
            stacklevel=1,
        )
    common_kwargs = {
        "output": args.output,
        "policy": replace(
            DEFAULT_POLICY,
            origin=args.origin,
            pepper=os.environ.get(PEPPER_ENV_VAR, DEFAULT_POLICY.pepper),
        ),
        "pace": Pace(args.every, args.files_per_batch),
    }
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in job_params
    } | dict(args.set)

    spark = build_session()
    with scratch_scope(spark):
        result = job(spark, args.data, **job_kwargs)
        if args.output:
            result = Store(spark, args.output).write(f"results/{args.job}", result)
        result.show()
