"""Command-line interface: ``python -m reknock JOB --data-dir ...``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from reknock.catalog import Job, jobs
from reknock.functions.times import now
from reknock.plans.cycle import RunTables, run_cycle
from reknock.plans.delivery import relay_outboxes
from reknock.plans.named import run_on_named_tables
from reknock.policy import Policy
from reknock.session import build_session
from reknock.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("reknock").setLevel(logging.INFO)

    options["policy"] = Policy(
        **{field.name: options.pop(field.name) for field in fields(Policy)}
    )
    options["locations"] = dict(options["locations"])
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    spark = build_session(web_ui=options.pop("web_ui"))
    if job is run_cycle:
        _handle_scheduler_call(spark, data_dir, **options)
        return

    result_path = options.pop("save_result")
    result = job(spark, data_dir, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def _handle_scheduler_call(
    spark: SparkSession,
    data_dir: str,
    body: str,
    topic: str | None,
    in_place: bool,
    **settings,
) -> None:
    workspace = Workspace(spark, data_dir, **settings)
    if in_place:
        report = run_on_named_tables(body, workspace)
    else:
        report = run_cycle(
            body,
            RunTables.of(workspace),
            workspace.clock,
            workspace.policy,
            settings["run_id"],
        )
    if report and topic:
        relay_outboxes(workspace, topic)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``call`` for the scheduler."""
    parser = argparse.ArgumentParser(prog="reknock")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    call_parser = subparsers.add_parser(
        "call", help="Make the monthly run if the call's body asks for it."
    )
    call_parser.set_defaults(job=run_cycle)
    call_parser.add_argument("--body", help="the raw body of the call")
    call_parser.add_argument(
        "--topic", help="also send the messages to this Kafka address or drop folder"
    )
    call_parser.add_argument(
        "--in-place", action="store_true", help="update the named catalog tables"
    )
    _add_settings(call_parser, needs_work_dir=True)

    for name, job in jobs().items():
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--save-result", metavar="DIR", help="write the result, not show it"
        )
        _add_settings(job_parser, needs_work_dir=False)
        _add_job_options(job_parser, job)
    return parser


def _add_settings(parser: argparse.ArgumentParser, needs_work_dir: bool) -> None:
    add = parser.add_argument
    add("--data-dir", required=True, help="holds the inputs as NAME.parquet")
    add(
        "--work-dir",
        required=needs_work_dir,
        help="holds the saved tables from job to job",
    )
    add(
        "--location",
        dest="locations",
        action="append",
        default=[],
        type=_parse_named_path,
        metavar="NAME=PATH",
        help="an input or the outbox that lies elsewhere; NAME=table:TABLE reads from the catalog",
    )
    add(
        "--clock",
        type=_parse_aware_datetime,
        default=now(),
        help="ISO 8601; default: now",
    )
    add("--run-id", help="names the output; default: made from the clock")
    add("--files-per-batch", type=int, help="streams: files per micro-batch")
    add(
        "--poll-seconds",
        type=int,
        help="streams: keep running, and look for files this often",
    )
    add(
        "--inputs-expire",
        action="store_true",
        help="old files of the inputs get deleted",
    )
    add(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    policy_group = parser.add_argument_group("policy")
    for field in fields(Policy):
        _add_option(policy_group, field.name, field.default)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job parameter with a bool, number, string or function default."""
    for parameter in inspect.signature(job).parameters.values():
        if isinstance(parameter.default, bool):
            parser.add_argument(f"--{parameter.name}", action="store_true")
        elif isinstance(parameter.default, int | float | str):
            _add_option(parser, parameter.name, parameter.default)
        elif inspect.isfunction(parameter.default):
            parser.add_argument(
                f"--{parameter.name}",
                type=pkgutil.resolve_name,
                default=parameter.default,
                metavar="MODULE:FUNCTION",
            )


def _add_option(group, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    group.add_argument(
        flag, type=type(default), default=default, help="default: %(default)s"
    )


def _parse_aware_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    if parsed.utcoffset() is None:
        raise argparse.ArgumentTypeError(
            "give an offset, as in 2024-02-23T12:00:00+07:00"
        )
    return parsed


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError("expected NAME=PATH")
    return name, path
