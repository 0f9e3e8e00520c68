"""Ingest, clean, featurize and forecast hourly grid readings on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridloom.forecasting.arima import DEFAULT_ORDER
from gridloom.functions.clock import API_PERIOD_LENGTHS
from gridloom.jobs.clean_files import clean_files
from gridloom.jobs.dashboard import refresh_dashboard, refresh_dashboard_from_zone
from gridloom.jobs.etl import run_etl
from gridloom.jobs.forecast import evaluate_arima
from gridloom.jobs.ingest import PageSource, ingest_respondents, create_runs
from gridloom.jobs.publish import publish_feature_table, publish_training_sequences
from gridloom.operators.ordering import TRAIN_SHARE
from gridloom.operators.sequences import SEQUENCE_LENGTH
from gridloom.operators.series import Series
from gridloom.operators.versions import FUEL_VERSION, current_demand, deduplicate_fuel
from gridloom.plans import named_queries
from gridloom.session import build_session
from gridloom.sources.csv_objects import read_objects
from gridloom.sources.datasets import FORMATS
from gridloom.sources.files import read_readings, write_parquet
from gridloom.sources.http import MAX_PAGES, HttpTransport, land_responses
from gridloom.sources.merged_table import BUCKETS, PARTITION_DAYS
from gridloom.sources.zones import ZONE_VERSION, ZONES, Zones
from gridloom.streaming.demand import CurrentDemand, DemandFeatures, ForecastErrors
from gridloom.streaming.fuel import (
    HourlyProfile,
    OutlierAlerts,
    PeriodMix,
    ReportingSessions,
)
from gridloom.streaming.landing import CleanReadings, PageIngest

STREAMS = {
    "pages": PageIngest,
    "clean": CleanReadings,
    "current-demand": CurrentDemand,
    "demand-features": DemandFeatures,
    "forecast-errors": ForecastErrors,
    "mix": PeriodMix,
    "profile": HourlyProfile,
    "sessions": ReportingSessions,
    "alerts": OutlierAlerts,
}

# A command returns its exit status, or nothing on success.
Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridloom").setLevel(logging.INFO)
    return args.run(spark or build_session(), args) or 0


def fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch respondents from the live source into raw CSV snapshots."""
    source = _http_page_source(args)
    return _report_run_outcomes(
        ingest_respondents(
            spark, source, args.root, args.respondents, args.frequency, args.max_pages
        )
    )


def etl(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch respondents and bring them through the raw, processed and model-ready zones."""
    runs = create_runs(
        spark,
        args.respondents,
        args.frequency,
        args.max_pages,
        started_at=args.started_at,
    )
    return _report_run_outcomes(
        run_etl(runs, _http_page_source(args), Zones(spark, args.root))
    )


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a folder of raw CSV files."""
    clean_files(read_objects(spark, args.input), args.root, args.name)


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the full feature table of raw readings."""
    readings = _load_readings(spark, args)
    series = _build_series(readings, args)
    publish_feature_table(
        readings,
        series,
        args.root,
        args.name,
        args.target,
        args.scale,
        args.output_format,
    )


def training_set(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish scaled features and the sequence samples cut from them."""
    readings = _load_readings(spark, args)
    publish_training_sequences(
        readings, _build_series(readings, args), args.root, args.length, args.horizon
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the dashboard's tables from fuel readings."""
    if args.zone:
        refresh_dashboard_from_zone(
            Zones(spark, args.input),
            args.root,
            args.zone,
            args.run_id,
            args.first,
            args.last,
        )
    else:
        refresh_dashboard(_load_readings(spark, args), args.root, args.first, args.last)


def arima(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and score one ARIMA model per series of fuel or demand readings."""
    readings = _load_readings(spark, args)
    version = ZONE_VERSION if args.zone else FUEL_VERSION
    current = (
        deduplicate_fuel(readings, version=version)
        if "type_name" in readings.columns
        else current_demand(readings)
    )
    _, scores = evaluate_arima(*current, args.root, args.order, args.train_share)
    scores.show(truncate=False)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over a landing folder."""
    job = STREAMS[args.job](spark, args.root, args.partition_days, args.buckets)
    job.start(args.input, args.interval).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    write_parquet(
        named_queries()[args.name](spark, args.input), f"{args.root}/{args.name}"
    ).show()


def _http_page_source(args: argparse.Namespace) -> PageSource:
    log_path = f"{args.root}/responses"
    return partial(
        land_responses,
        transport=HttpTransport(args.url),
        log_path=log_path,
        connections=args.connections,
    )


def _load_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.zone:
        if args.newest or args.run_id is not None:
            raise SystemExit("--newest and --run-id need --zone")
        return read_readings(spark, args.input, args.input_format)
    zones = Zones(spark, args.input)
    if args.run_id is not None:
        return zones.readings(args.zone, zones.find(args.zone, args.run_id))
    return zones.readings(args.zone, zones.newest(args.zone) if args.newest else None)


def _report_run_outcomes(outcomes: DataFrame) -> int:
    outcomes.show(truncate=False)
    return 0 if outcomes.filter("failure IS NOT NULL").isEmpty() else 1


def _build_series(readings: DataFrame, args: argparse.Namespace) -> Series:
    def present(*names: str) -> list[str]:
        return [name for name in names if name in readings.columns]

    keys = present("respondent", "type_name") if args.keys is None else args.keys
    ties = [
        name
        for name in present(
            "type_name", "reading_id", "demand_id", "run_id", "position"
        )
        if name not in keys
    ]
    return Series(tuple(keys), tuple(ties), value=args.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Command, reads: bool = True) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if reads:
            command.add_argument(
                "--input", required=True, help="file or folder to read"
            )
        command.add_argument("--root", required=True, help="folder to write under")
        return command

    fetching = add(fetch, reads=False)
    loading = add(etl, reads=False)
    for command in (fetching, loading):
        command.add_argument("respondents", nargs="+")
        command.add_argument(
            "--url", required=True, help="endpoint of the paged source"
        )
        command.add_argument(
            "--frequency", choices=API_PERIOD_LENGTHS, default="hourly"
        )
        command.add_argument("--max-pages", type=int, default=MAX_PAGES)
        command.add_argument(
            "--connections", type=int, default=8, help="concurrent requests"
        )
    loading.add_argument(
        "--started-at",
        type=datetime.fromisoformat,
        help="run stamp; repeat it to resume",
    )

    add(clean).add_argument(
        "--name", default="cleaned", help="output name; stamped unless it ends in .csv"
    )

    table = add(features)
    samples = add(training_set)
    charts = add(dashboard)
    models = add(arima)
    for command in (table, samples, charts, models):
        command.add_argument("--input-format", choices=FORMATS, default="parquet")
        command.add_argument(
            "--zone",
            choices=ZONES,
            help="read this zone, with the root of an ETL as the input",
        )
        snapshots = command.add_mutually_exclusive_group()
        snapshots.add_argument(
            "--run-id", type=int, help="read only this run's snapshot of the zone"
        )
        snapshots.add_argument(
            "--newest",
            action="store_true",
            help="read only each respondent's newest snapshot",
        )
    for command in (table, samples):
        command.add_argument("--target", default="value")
        command.add_argument(
            "--keys",
            nargs="*",
            help="columns that tell series apart; none makes one sequence",
        )
    table.add_argument("--name", help="output name; time-stamped by default")
    table.add_argument("--output-format", choices=FORMATS, default="parquet")
    table.add_argument("--scale", action=argparse.BooleanOptionalAction, default=True)
    samples.add_argument("--length", type=int, default=SEQUENCE_LENGTH)
    samples.add_argument("--horizon", type=int, default=1)

    charts.add_argument("--first", type=date.fromisoformat)
    charts.add_argument("--last", type=date.fromisoformat)

    models.add_argument(
        "--order", type=int, nargs=3, default=DEFAULT_ORDER, metavar=("P", "D", "Q")
    )
    models.add_argument("--train-share", type=float, default=TRAIN_SHARE)

    streaming = add(stream)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--partition-days",
        type=int,
        default=PARTITION_DAYS,
        help="days per stored partition",
    )
    streaming.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="groups of respondents that are stored apart",
    )
    streaming.add_argument(
        "--interval",
        help='how often to poll, such as "1 minute"; by default stop once caught up',
    )

    add(query).add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser
