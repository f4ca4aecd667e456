"""Clean, profile and forecast hourly road-traffic counts on Spark."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanecast.catalog import jobs
from lanecast.errors import JobError
from lanecast.functions.clock import TEST_YEAR
from lanecast.plans.audit import run_audit
from lanecast.plans.cleaning import export_cleaned
from lanecast.plans.features import Features
from lanecast.plans.ingest import ingest_csv_folder
from lanecast.plans.requests import TYPED_HISTORY
from lanecast.plans.scoring import answer_request
from lanecast.plans.selection import SELECTION_PERIODS
from lanecast.plans.stages import STAGES, Stages
from lanecast.session import build_session, end_session
from lanecast.sources.workspace import Workspace

# Default forecast request values: a dry, mild morning with average traffic.
_REQUEST_DEFAULTS = {
    "target_hour": 8,
    "weather_label": "clear",
    "weather_desc": "",
    "temp_c": 15.0,
    "rain_1h": 0.0,
    "snow_1h": 0.0,
    "clouds_all": 0,
    **dict.fromkeys(TYPED_HISTORY.values(), 3000),
}


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the pipeline from raw readings to scored requests, skipping completed stages."""
    workspace = Workspace(spark, options.output)
    stage_args = (
        options.test_year,
        options.without_lookahead,
        options.select_on,
        options.learned_cap,
    )
    stages = Stages(options.input, workspace, *stage_args)
    return (
        stages.run_alone(options.only)
        if options.only
        else stages.resume(options.stop_after)
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job by name and save its output under results/."""
    job = jobs()[options.name]
    optional_args = {"output_dir": options.output, "every": options.every}
    job_kwargs = {
        name: value
        for name, value in optional_args.items()
        if name in inspect.signature(job).parameters
    }
    if options.every and "every" not in job_kwargs:
        raise JobError(f"{options.name} is not a streaming job")
    return Workspace(spark, options.output).save(
        f"results/{options.name}", job(spark, options.input, **job_kwargs)
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder of CSV exports into the readings table of a data folder."""
    return ingest_csv_folder(spark, options.input, options.output, options.station_id)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Forecast one hour with the published model."""
    return answer_request(
        Workspace(spark, options.output), vars(options), options.learned_cap
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the stored features for data leakage and exit with a non-zero status on any violation."""
    return run_audit(Workspace(spark, options.output), options.test_year)


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the cleaned table and any stored feature sets to CSV."""
    workspace = Workspace(spark, options.output)
    if Features.exist_in(workspace):
        Features.load(workspace).export(workspace)
    return export_cleaned(workspace)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, input_help: str | None, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **kwargs
        )
        subparser.set_defaults(action=action)
        if input_help:
            subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for processed data, models and reports",
        )
        return subparser

    tables_help = "folder with the input tables"
    run = add_command("run", _run_pipeline, tables_help)
    stage_group = run.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    stage_group.add_argument(
        "--only",
        choices=STAGES,
        help="run just this stage, even if it has finished before",
    )
    run.add_argument(
        "--without-lookahead",
        action="store_true",
        help="keep the test period out of earlier rows",
    )
    run.add_argument(
        "--select-on",
        choices=SELECTION_PERIODS,
        default="test",
        help="period that picks the final model",
    )

    summaries = (
        f"  {name:28} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs().items()
    )
    help_kwargs = {
        "epilog": "jobs:\n" + "\n".join(summaries),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    job = add_command("job", _run_job, tables_help, **help_kwargs)
    job.add_argument(
        "name", choices=jobs(), metavar="name", help="one of the jobs below"
    )
    job.add_argument(
        "--every",
        help='keep a streaming job running, with a batch at this interval, such as "1 minute"',
    )

    ingest = add_command(
        "ingest",
        _ingest,
        "folder with CSV files, optionally in station_id=<number> subfolders",
    )
    ingest.add_argument(
        "--station-id",
        type=int,
        default=0,
        help="the station, if there are no such subfolders",
    )

    forecast = add_command("forecast", _forecast, None)
    forecast.add_argument(
        "--target-date",
        type=date.fromisoformat,
        required=True,
        help="such as 2018-07-04",
    )
    forecast.add_argument("--is-holiday", action="store_true")
    for field, default in _REQUEST_DEFAULTS.items():
        flag = "--" + field.replace("_", "-")
        forecast.add_argument(
            flag, type=type(default), default=default, help="default: %(default)r"
        )

    for command in (run, forecast):
        command.add_argument(
            "--learned-cap",
            action="store_true",
            help="cap rain as the training rows were capped",
        )
    for command in (run, add_command("audit", _audit, None)):
        command.add_argument(
            "--test-year",
            type=int,
            default=TEST_YEAR,
            help="the first year of the test period",
        )
    add_command("export", _export, None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit status."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        options.action(spark, options).show(truncate=40)
    except JobError as error:
        print(f"lanecast: {error}", file=sys.stderr)
        return 1
    finally:
        end_session(spark)
    return 0
