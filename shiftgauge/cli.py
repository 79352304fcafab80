"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from shiftgauge.functions.dates import utc_now
from shiftgauge.jobs import (
    dashboards,
    deployment,
    dimensions,
    exports,
    facts,
    loads,
    nightly,
    quarantine,
    scoring,
    team_days,
)
from shiftgauge.kpis import FOLDERS
from shiftgauge.plans.conform import ROW_ID_ORDER, VERSION_TIME_ORDER
from shiftgauge.plans.integrity import enforce_constraints
from shiftgauge.queries.catalog import all_queries
from shiftgauge.session import build_session
from shiftgauge.sources.database import Database
from shiftgauge.sources.landing import read_landing_files, stream_landing_files
from shiftgauge.sources.topic import read_topic
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.streaming import alerts, ingest, monitors
from shiftgauge.tables import (
    CHANNELS,
    EVENTS,
    FACTS,
    INTAKE,
    LOADED_TABLES,
    SERVICE_LINES,
    TEAM_DAYS,
)

# JDBC URLs usually contain a password, so read it from the environment instead of an argument.
JDBC_URL_VARIABLE = "SHIFTGAUGE_JDBC_URL"

EVENT_STREAMS = {
    "ingest": ingest.ingest_events,
    "history": ingest.record_history,
    "dead-letters": ingest.record_dead_letters,
    "feed-health": monitors.watch_feed_health,
    "agent-board": monitors.keep_agent_board,
    "risk-alerts": alerts.raise_risk_alerts,
    "risk-scores": alerts.score_live_risk,
    "forecast-breaches": alerts.watch_forecast_bounds,
}

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--landing": {"required": True, "help": "root folder of the landing CSV files"},
    "--source": {"help": "folder of input tables, if they are not in the warehouse"},
    "--date": {**_DAY, "required": True, "help": "execution date"},
    "--dates": {**_DAY, "required": True, "nargs": "+", "help": "execution dates"},
    "--start": {**_DAY, "required": True, "help": "first day"},
    "--days": {"type": int, "default": loads.BACKFILL_DAYS, "help": "number of days"},
    "--run-date": {**_DAY, "help": "date to put on the scores; today by default"},
    "--folders": {
        "nargs": "+",
        "choices": FOLDERS,
        "default": FOLDERS,
        "help": "channel folders",
    },
    "--by-time": {
        "dest": "precedence",
        "action": "store_const",
        "const": VERSION_TIME_ORDER,
        "default": (),
        "help": "never overwrite a newer event with a file",
    },
    "--database": {"help": "also list the tables under this name in Spark's catalog"},
    "--table": {"default": TEAM_DAYS.name, "help": "name of the database table"},
    "--rescore": {
        "action": "store_true",
        "help": "recompute the models instead of reading them",
    },
    "--kafka": {
        "nargs": 2,
        "metavar": ("SERVERS", "TOPIC"),
        "help": "read events from Kafka",
    },
    "--interval": {"help": "keep running, with a batch this often, e.g. '1 minute'"},
    "--output": {"help": "new folder to write the result to, instead of showing it"},
    "stream": {"choices": EVENT_STREAMS},
    "query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "one of those below",
    },
}

Handler = Callable[[Warehouse, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(*options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@_register_command("--source", "--database")
def create(warehouse: Warehouse, args: Namespace) -> None:
    """Create missing tables, loading them from the source where available."""
    deployment.create_warehouse(warehouse, _source(warehouse, args))
    if args.database:
        deployment.register_tables(warehouse, args.database)


@_register_command()
def audit(warehouse: Warehouse, args: Namespace) -> None:
    """Check all constraints and fail on any violation."""
    enforce_constraints(deployment.audit_warehouse(warehouse))


@_register_command("--source", "--start", "--days")
def seed(warehouse: Warehouse, args: Namespace) -> None:
    """Seed the empty dimensions from service lines and the agent intake."""
    service_lines, hires = _source(warehouse, args).read_all(SERVICE_LINES, INTAKE)
    dimensions.seed_dimensions(warehouse, service_lines, hires, args.start, args.days)


@_register_command("--source", "--output")
def onboard(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Add the intake's new hires to the agent dimension."""
    return dimensions.onboard_agents(warehouse, _source(warehouse, args).read(INTAKE))


@_register_command("--output")
def extend_calendar(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Extend the calendar back to the first hire date and ahead by a week."""
    return dimensions.extend_calendar(warehouse)


@_register_command("--landing", "--date", "--folders", "--by-time")
def load(warehouse: Warehouse, args: Namespace) -> None:
    """Load one day's files and merge that day's team totals."""
    loads.load_day(warehouse, args.landing, args.date, args.folders, args.precedence)
    compact(warehouse, args)


@_register_command("--landing", "--by-time", "--output")
def catch_up(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load every date that has no successful daily load."""
    read_days = partial(read_landing_files, warehouse.spark, args.landing)
    report = loads.catch_up(warehouse, read_days, args.precedence)
    compact(warehouse, args)
    return report


@_register_command("--by-time", "--output")
def replay(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the quarantined rows that have become valid."""
    return quarantine.replay_quarantine(warehouse, args.precedence or ROW_ID_ORDER)


@_register_command()
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact revisions into the fact, team total and quarantine tables."""
    for table in LOADED_TABLES:
        warehouse.compact(table)


@_register_command("--landing", "--start", "--days")
def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Replace all facts and team totals from a range of files."""
    loads.backfill(warehouse, args.landing, args.start, args.days)


@_register_command("--landing", "--dates", "--output")
def insert(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Insert new agent-day facts without updating existing rows."""
    landing_df = read_landing_files(warehouse.spark, args.landing, args.dates)
    return facts.insert_new_facts(warehouse, landing_df)


@_register_command("--landing", "--dates", "--output")
def stage(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Stage fully valid files and reject any file that contains errors."""
    landing_df = read_landing_files(warehouse.spark, args.landing, args.dates)
    return facts.stage_valid_files(warehouse, landing_df)


@_register_command("--landing", "--dates")
def intake(warehouse: Warehouse, args: Namespace) -> None:
    """Stage valid records and quarantine invalid ones."""
    facts.stage_valid_records(
        warehouse, read_landing_files(warehouse.spark, args.landing, args.dates)
    )


@_register_command("--output")
def repair(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Find and repair the team totals that no longer match the facts."""
    return team_days.repair_team_days(warehouse)


@_register_command("--dates")
def rollup(warehouse: Warehouse, args: Namespace) -> None:
    """Recompute and merge the team totals for the given dates."""
    team_days.run_team_rollup(warehouse, args.dates)


@_register_command()
def anomalies(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the anomaly table."""
    scoring.refresh_anomalies(warehouse)


@_register_command("--run-date")
def risk(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the agent risk table."""
    scoring.refresh_agent_risk(warehouse, args.run_date)


@_register_command()
def forecast(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the prediction table."""
    scoring.refresh_forecasts(warehouse)


@_register_command("--landing", "--date", "--by-time")
def night(warehouse: Warehouse, args: Namespace) -> None:
    """Load a day's files, rebuild the team totals and refresh all three models."""
    landing_df = read_landing_files(warehouse.spark, args.landing, [args.date])
    nightly.run_nightly_pipeline(warehouse, landing_df, args.date, args.precedence)


@_register_command("--landing")
def export(warehouse: Warehouse, args: Namespace) -> None:
    """Write the facts out as landing files."""
    exports.export_facts(
        warehouse.read(FACTS), warehouse.lookup(CHANNELS), args.landing
    )


@_register_command("--table")
def publish_database(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the team totals in the database at SHIFTGAUGE_JDBC_URL."""
    database = Database(warehouse.spark, os.environ[JDBC_URL_VARIABLE])
    exports.publish_team_days(warehouse.read(TEAM_DAYS), database, args.table)


@_register_command()
def publish_models(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the three model tables in the database at SHIFTGAUGE_JDBC_URL."""
    database = Database(warehouse.spark, os.environ[JDBC_URL_VARIABLE])
    exports.publish_model_tables(warehouse, database)


@_register_command("--rescore", "--output")
def publish_dashboards(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish a new edition of the ten dashboard pages."""
    if args.rescore:
        snapshot = dashboards.recompute_snapshot(warehouse, utc_now().date())
    else:
        snapshot = dashboards.read_snapshot(warehouse)
    return dashboards.publish_dashboards(snapshot, warehouse)


@_register_command("stream", "--source", "--kafka", "--interval")
def stream_events(warehouse: Warehouse, args: Namespace) -> None:
    """Run the selected streaming query on live events."""
    if args.kafka:
        events = read_topic(warehouse.spark, *args.kafka)
    else:
        events = _source(warehouse, args).read_stream(EVENTS)
    EVENT_STREAMS[args.stream](warehouse, events, args.interval).awaitTermination()


@_register_command("--landing", "--interval")
def stream_landing(warehouse: Warehouse, args: Namespace) -> None:
    """Load landing files as they arrive; the latest delivery takes precedence."""
    landing_df = stream_landing_files(warehouse.spark, args.landing)
    ingest.ingest_landing(
        warehouse, landing_df, args.interval, VERSION_TIME_ORDER
    ).awaitTermination()


@_register_command("query", "--output")
def query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a predefined, read-only query against the warehouse."""
    return all_queries()[args.query](warehouse.spark, warehouse.root)


def _source(warehouse: Warehouse, args: Namespace) -> Warehouse:
    return Warehouse(warehouse.spark, args.source) if args.source else warehouse


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shiftgauge", description="Contact-centre analytics on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        command = commands.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(handler=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    commands.choices["query"].epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}"
        for name, query_fn in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"shiftgauge {args.command}")
    result = args.handler(Warehouse(spark, args.warehouse), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
