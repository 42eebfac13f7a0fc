"""Command-line interface. See ``python -m shoplens --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplens.batch.config import BatchConfig, Parameters
from shoplens.batch.run import publish_release, run_batch
from shoplens.plans.catalog import Job, all_jobs, get_job_defaults
from shoplens.plans.live import LIVE_TABLES, update_live_table
from shoplens.plans.shop import Shop
from shoplens.session import start_session
from shoplens.sources.parquet import check_tables, save_dataset

JobRunner = Callable[[SparkSession], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in all_jobs().items():
            defaults = "".join(
                f" [{param}={value}]" for param, value in get_job_defaults(job).items()
            )
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}{defaults}")
        return
    try:
        runner = arguments.prepare(arguments)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("shoplens").setLevel(logging.INFO)
    runner(start_session(f"shoplens {arguments.command}")).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoplens", description="Analytics and recommendations for an online shop."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the jobs")

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", required=True, help="folder with the tables, each as <table>.parquet"
    )
    common.add_argument("--output", required=True, help="folder for the results")
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="the day to report on (today)",
    )

    run = commands.add_parser(
        "run", parents=[common], help="run one job and store its result"
    )
    run.add_argument("job", help="a name from `shoplens list`")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a parameter of the job",
    )
    run.set_defaults(prepare=_job)

    batch = commands.add_parser(
        "batch", help="write the batch's datasets from CSV feeds"
    )
    batch.add_argument("config", help="YAML or JSON file with paths and parameters")
    batch.set_defaults(prepare=_batch)

    publish = commands.add_parser(
        "publish", parents=[common], help="build or resume a release, and publish it"
    )
    publish.add_argument(
        "--release",
        required=True,
        help="a name for this run; use the same one to resume it",
    )
    publish.set_defaults(prepare=_publish)

    stream = commands.add_parser(
        "stream", parents=[common], help="apply newly arrived files to a stored table"
    )
    stream.add_argument("table", choices=LIVE_TABLES)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of Parquet files for each feed",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or the like",
    )
    stream.set_defaults(prepare=_stream)
    return parser


def _job(arguments: argparse.Namespace) -> JobRunner:
    job = all_jobs().get(arguments.job)
    if job is None:
        raise ValueError(f"there is no job {arguments.job}; see `shoplens list`")
    job_params = inspect.signature(job).parameters
    options = dict(_parse_job_param(job, assignment) for assignment in arguments.set)
    if "as_of" in job_params:
        options["as_of"] = arguments.as_of or date.today()
    elif arguments.as_of:
        raise ValueError(f"{arguments.job} covers all dates and takes no --as-of")

    def run_job(spark: SparkSession) -> DataFrame:
        check_tables(spark, arguments.data)
        if "output_dir" in job_params:
            return job(spark, arguments.data, output_dir=arguments.output, **options)
        return save_dataset(
            job(spark, arguments.data, **options), arguments.output, arguments.job
        )

    return run_job


def _parse_job_param(job: Job, assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    defaults = get_job_defaults(job)
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no parameter {name}; it has {', '.join(defaults) or 'none'}"
        )
    return name, typing.get_type_hints(job)[name](value)


def _batch(arguments: argparse.Namespace) -> JobRunner:
    config = BatchConfig.from_file(arguments.config)
    return lambda spark: run_batch(spark, config)


def _publish(arguments: argparse.Namespace) -> JobRunner:
    params = Parameters(arguments.as_of or date.today())
    return lambda spark: publish_release(
        spark, arguments.data, arguments.output, arguments.release, params
    )


def _stream(arguments: argparse.Namespace) -> JobRunner:
    stream_args = arguments.inbox, arguments.output, arguments.every, arguments.as_of
    return lambda spark: update_live_table(
        arguments.table, Shop(spark, arguments.data), *stream_args
    )


if __name__ == "__main__":
    main()
