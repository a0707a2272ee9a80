"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from voltfare.config import Settings
from voltfare.feeds import FEEDS
from voltfare.operators import intervals
from voltfare.plans import learning, reporting, revision, runs, serving
from voltfare.plans.districts import run_districts
from voltfare.plans.incremental import ZoneHourTable
from voltfare.plans.ingest import ingest_folders
from voltfare.plans.network import FeedNetwork
from voltfare.plans.panel import build_panel
from voltfare.plans.session_log import load_session_log
from voltfare.plans.validation import validate_readings
from voltfare.queries.catalog import discover_queries
from voltfare.session import start_session
from voltfare.sources.csv_files import read_folder_lines, read_session_log
from voltfare.streaming.readings import HourlyMeasures, ReadingIngest, ZoneStatus
from voltfare.streaming.sessions import SessionProfile
from voltfare.streaming.tariffs import CongestionAlerts, ForecastTariffs, TariffSignals

PREVIEW_ROWS = 20
STREAMS = {
    "ingest": ReadingIngest,
    "measures": HourlyMeasures,
    "status": ZoneStatus,
    "signals": TariffSignals,
    "alerts": CongestionAlerts,
    "sessions": SessionProfile,
}


def run(spark: SparkSession, inputs: str, output: str, settings: Settings) -> DataFrame:
    """Train the forecasters, compute tariffs, project their impact and write the five result tables."""
    return runs.run_tariffs(FeedNetwork(spark, inputs), output, settings).metrics


def baseline(
    spark: SparkSession, inputs: str, output: str, settings: Settings
) -> DataFrame:
    """Write the five result tables for the persistence (no-change) forecast."""
    return runs.run_full_baseline(FeedNetwork(spark, inputs), output, settings).metrics


def districts(
    spark: SparkSession, folders: str, sessions: str, output: str, settings: Settings
) -> DataFrame:
    """Execute the 'run' pipeline for every district with a complete set of CSV files and show each folder's status."""
    session_log_df = read_session_log(spark, sessions)
    return run_districts(
        read_folder_lines(spark, folders), session_log_df, output, settings
    )


def report(
    spark: SparkSession, results: str, output: str, district: int | None
) -> DataFrame:
    """Write the chart datasets for a completed run."""
    return reporting.write_reports(spark, results, output, district)["headline"]


def reprice(
    spark: SparkSession,
    results: str,
    output: str,
    district: int | None,
    settings: Settings,
) -> DataFrame:
    """Reprice a completed run with a new policy or demand response, without retraining, and compare the metrics."""
    original_results = _read_run_results(spark, results, district)
    return revision.compare_metrics(
        original_results, revision.reprice(original_results, output, settings)
    )


def ranges(
    spark: SparkSession,
    results: str,
    output: str,
    district: int | None,
    coverage: float,
    settings: Settings,
) -> DataFrame:
    """Write prediction intervals for a completed run's forecasts and show their coverage by tariff signal."""
    ranges_df = revision.write_tariff_ranges(
        _read_run_results(spark, results, district), output, settings.policy, coverage
    )
    return intervals.coverage_by_signal(ranges_df)


def ingest(spark: SparkSession, folders: str, output: str) -> DataFrame:
    """Validate district CSV folders and load them into typed tables."""
    return ingest_folders(read_folder_lines(spark, folders), output)


def load_sessions(spark: SparkSession, sessions: str, output: str) -> DataFrame:
    """Load session log CSV files into a typed table and quarantine records that lack a valid start or end time."""
    return load_session_log(spark, sessions, output).manifest.drop("log")


def validate(spark: SparkSession, inputs: str, output: str) -> DataFrame:
    """Count invalid readings per feed and quarantine those without a timestamp."""
    return validate_readings(FeedNetwork(spark, inputs), output)


def train(
    spark: SparkSession, inputs: str, model: str, strict: bool, settings: Settings
) -> DataFrame:
    """Train and save the forecasters and compare them with the naive baselines."""
    return serving.train_and_save(FeedNetwork(spark, inputs), model, settings, strict)


def price(
    spark: SparkSession,
    inputs: str,
    zone_hours: str | None,
    model: str,
    output: str,
    settings: Settings,
) -> DataFrame:
    """Compute each zone's next-hour tariff with a saved model."""
    zone_hours_df = ZoneHourTable(spark, zone_hours).read() if zone_hours else None
    return serving.publish_latest_hour(
        FeedNetwork(spark, inputs, zone_hours_df), model, output, settings
    )


def recalibrate(
    spark: SparkSession, inputs: str, model: str, settings: Settings
) -> DataFrame:
    """Train any missing weekly model versions and track the forecast error of every version."""
    return learning.recalibrate_weekly(
        build_panel(FeedNetwork(spark, inputs), settings).rows, model, settings.boosting
    )


def upsert(spark: SparkSession, inputs: str, output: str, through: date) -> DataFrame:
    """Upsert pending daily loads into the stored zone-hour table."""
    readings_df = FeedNetwork(spark, inputs).dated_readings(*FEEDS)
    table = ZoneHourTable(spark, output)
    table.catch_up(readings_df, through)
    return table.load_history()


def stream(
    spark: SparkSession,
    job: str,
    inputs: str,
    output: str,
    every: str | None,
    settings: Settings,
) -> DataFrame:
    """Run a streaming job that updates a table from the live inputs."""
    return STREAMS[job](FeedNetwork(spark, inputs), output, settings).run(every)


def serve(
    spark: SparkSession,
    inputs: str,
    model: str,
    output: str,
    every: str | None,
    settings: Settings,
) -> DataFrame:
    """Publish forecast-based tariffs from a saved model as each hourly window closes."""
    return ForecastTariffs(FeedNetwork(spark, inputs), output, model, settings).run(
        every
    )


def query(spark: SparkSession, name: str, inputs: str, output: str) -> DataFrame:
    """Run a predefined query and write its result as Parquet."""
    discover_queries()[name](spark, inputs).write.mode("overwrite").parquet(
        f"{output}/{name}"
    )
    return spark.read.parquet(f"{output}/{name}")


def _read_run_results(
    spark: SparkSession, results: str, district: int | None
) -> runs.RunResults:
    return (
        runs.read_results_with_inferred_scope(spark, results)
        if district is None
        else runs.read_district_results(spark, results, district)
    )


COMMANDS: tuple[Callable[..., DataFrame | None], ...] = (
    *(run, baseline, districts, report, reprice, ranges),
    *(ingest, load_sessions, validate, upsert),
    *(train, price, recalibrate),
    *(stream, serve, query),
)
# Maps each command parameter to its CLI flag and argparse options.
OPTIONS = {
    "job": ("--job", {"required": True, "choices": STREAMS}),
    "name": (
        "--name",
        {
            "required": True,
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    ),
    "inputs": (
        "--inputs",
        {"required": True, "help": "folder with the Parquet input tables"},
    ),
    "zone_hours": (
        "--zone-hours",
        {"help": "output folder of 'upsert', to use instead of the reading feeds"},
    ),
    "folders": (
        "--folders",
        {
            "required": True,
            "help": "a district's CSV folder, or a folder of such folders",
        },
    ),
    "sessions": (
        "--sessions",
        {"required": True, "help": "the session log: a CSV file, or a folder of them"},
    ),
    "results": (
        "--results",
        {"required": True, "help": "output folder of a finished run"},
    ),
    "model": ("--model", {"required": True, "help": "folder of the saved model"}),
    "output": ("--output", {"required": True, "help": "folder to write to"}),
    "strict": (
        "--strict",
        {
            "action": "store_true",
            "help": "keep the saved model if the new one misses a bar",
        },
    ),
    "district": (
        "--district",
        {"type": int, "help": "one folder id, after a run for districts"},
    ),
    "coverage": (
        "--coverage",
        {
            "type": float,
            "default": intervals.TARGET_COVERAGE,
            "help": "how often a range should hold",
        },
    ),
    "through": (
        "--through",
        {
            "required": True,
            "type": date.fromisoformat,
            "help": "the last day that is complete",
        },
    ),
    "every": (
        "--every",
        {
            "help": "how often to look for input, such as '1 minute'; default: catch up and stop"
        },
    ),
    "settings": (
        "--set",
        {
            "action": "append",
            "default": [],
            "help": "a TOML assignment: policy.flat_tariff=18.0",
        },
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and preview its result."""
    parser = argparse.ArgumentParser(
        prog="voltfare", description="Forecasts and tariffs for charging networks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        command_name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            flag, kwargs = OPTIONS[name]
            subparser.add_argument(flag, dest=name, **kwargs)

    options = vars(parser.parse_args(argv))
    if "settings" in options:
        try:
            options["settings"] = Settings().updated(
                tomllib.loads("\n".join(options["settings"]))
            )
        except (TypeError, ValueError) as error:
            parser.error(f"--set: {error}")
    result_df = options.pop("command")(start_session(), **options)
    if result_df is not None:
        result_df.show(PREVIEW_ROWS, truncate=False)
