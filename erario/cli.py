"""Command-line interface. Run with ``python -m erario COMMAND`` or through ``spark-submit``."""

import argparse
import json
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from erario.functions.urls import DEFAULT_SITE
from erario.models import clustering, forecasts
from erario.operators import crawl, grid, lookup
from erario.operators.frames import summarize, union
from erario.plans import csv_route, district_map, full_build, loads, publishing, salvage
from erario.queries.catalog import get_query_parameters, discover_queries
from erario.schemas import CLOSED_YEARS, FACTS, PAGES
from erario.session import build_session
from erario.sources import database, site, text_files
from erario.sources.dataset import Dataset
from erario.sources.document_folder import DocumentFolder
from erario.sources.scratch import scratch_scope
from erario.sources.tables import replace_table
from erario.sources.warehouse import Warehouse
from erario.streaming import ingest, monitors
from erario.streaming.jobs import StreamJob, read_file_stream

GOVERNMENT_KINDS = ["regional", "province", "district"]
MAX_DISPLAY_ROWS = 50

OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {
        "required": True,
        "help": "folder of the fact table, quarantine and load metrics",
    },
    "--folder": {
        "required": True,
        "help": "folder of the files that the command reads or writes",
    },
    "--out": {
        "help": "write the result here as Parquet, in place of showing its first rows"
    },
    "--kinds": {
        "nargs": "+",
        "choices": GOVERNMENT_KINDS,
        "default": GOVERNMENT_KINDS,
        "help": "kinds of government (default: all)",
    },
    "--places": {
        "nargs": "+",
        "metavar": "UBIGEO",
        "help": "only governments in these places",
    },
    "--district-map": {
        "help": "JSON map file to use in place of the table district_codes"
    },
    "--map-file": {
        "help": "JSON file to write (default: district_map.json in the warehouse)"
    },
    "--years": {
        "nargs": "+",
        "type": int,
        "default": list(CLOSED_YEARS),
        "help": "default: 2016 to 2024",
    },
    "--year": {
        "type": int,
        "default": date.today().year,
        "help": "default: the current year",
    },
    "--run-name": {
        "default": "initial",
        "help": "stages that finished under this name are skipped",
    },
    "--append": {
        "action": "store_true",
        "help": "keep what is there, in place of replacing it",
    },
    "--site": {
        "default": DEFAULT_SITE,
        "help": "URL of the report page, without a query",
    },
    "--connections": {
        "type": int,
        "default": 4,
        "help": "how many connections to use at once",
    },
    "--pause": {
        "type": float,
        "default": 0.5,
        "help": "seconds that a connection waits before each request",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "fetch again what landed before this time",
    },
    "--min-calls": {
        "type": int,
        "default": 0,
        "help": "only what the lookup was asked for this often",
    },
    "--for-documents": {
        "action": "store_true",
        "help": "fetch sorted reports and district listings",
    },
    "--connection": {
        "required": True,
        "help": 'JSON file like {"module": "psycopg", "table": ..., "settings": ...}',
    },
    "--jdbc": {
        "required": True,
        "help": 'JSON file like {"url": "jdbc:...", "table": ..., "properties": {...}}',
    },
    "--landing": {"required": True, "help": "folder in which Parquet files land"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {
        "help": 'keep running at an interval such as "5 minutes", in place of catching up once'
    },
    "--fold-every": {
        "type": int,
        "default": 20,
        "help": "batches whose pages enter the fact table together",
    },
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "parameters of the query",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see the command queries",
    },
    "statement": {"help": "for example: SELECT * FROM place_spending('0731', 'c')"},
}
_GOVERNMENT_OPTIONS = ["--data", "--kinds", "--places", "--district-map"]
_LOAD_OPTIONS = [*_GOVERNMENT_OPTIONS, "--years", "--warehouse"]
_DOCUMENT_OPTIONS = [*_GOVERNMENT_OPTIONS, "--year", "--warehouse", "--folder"]
_STREAM_OPTIONS = ["--landing", "--checkpoint", "--every"]


@dataclass(frozen=True)
class Run:
    """Parsed arguments for one CLI invocation, with access to the sources and sinks they specify."""

    args: argparse.Namespace
    at_end: ExitStack

    @cached_property
    def spark(self) -> SparkSession:
        session = SparkSession.getActiveSession() or build_session()
        self.at_end.enter_context(scratch_scope(session))
        return session

    @property
    def data(self) -> Dataset:
        return Dataset(self.spark, self.args.data)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def documents(self) -> DocumentFolder:
        return DocumentFolder(self.spark, self.args.folder)

    @property
    def target_database(self) -> database.Database:
        return database.Database(
            **_read_connection_settings(self.args.connection),
            connections=self.args.connections,
        )

    @property
    def request_grid(self) -> grid.RequestGrid:
        return self.grid_of(*dict.fromkeys(self.args.kinds))

    @property
    def landing_pages(self) -> DataFrame:
        return read_file_stream(self.spark, self.args.landing, PAGES)

    def grid_of(self, *kinds: str) -> grid.RequestGrid:
        governments = union(*map(self._governments, kinds))
        if self.args.places:
            governments = grid.filter_by_places(governments, self.args.places)
        return grid.RequestGrid(
            governments,
            sorted(set(self.args.years)) if "years" in self.args else [self.args.year],
        )

    def emit(self, result: DataFrame) -> None:
        if self.args.out:
            replace_table(result, self.args.out)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=60)

    def follow(self, job: StreamJob) -> None:
        if self.args.every:
            job.start(self.args.checkpoint, self.args.every).awaitTermination()
        else:
            job.catch_up(self.args.checkpoint)

    def _governments(self, kind: str) -> DataFrame:
        if kind == "regional":
            return grid.get_regions(self.data.entities)
        if kind == "province":
            return grid.get_provinces(self.data.places)
        if self.args.district_map:
            return grid.get_districts(
                self.data.places,
                district_map.read_district_map(self.spark, self.args.district_map),
            )
        return grid.get_districts(self.data.places, self.data.district_codes)


Command = Callable[[Run], None]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``OPTIONS``, using its docstring as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command(
    *_GOVERNMENT_OPTIONS,
    "--years",
    "--landing",
    "--site",
    "--connections",
    "--pause",
    "--since",
    "--for-documents",
)
def fetch(run: Run) -> None:
    """Fetch the pages that have not landed yet."""
    request_grid, args = run.request_grid, run.args
    requests = (
        request_grid.document_urls(args.site)
        if args.for_documents
        else request_grid.load_urls(args.site)
    )
    site.fetch_pages(
        requests,
        args.landing,
        site.FetchPolicy(args.connections, args.pause),
        since=args.since,
    )


@command(
    *_GOVERNMENT_OPTIONS,
    "--years",
    "--landing",
    "--site",
    "--connections",
    "--pause",
    "--min-calls",
)
def refetch(run: Run) -> None:
    """Fetch again the requests that have no loadable page in --data."""
    args = run.args
    pending = crawl.next_crawl(
        run.request_grid, run.data.pages, run.data.lookup_calls, args.site
    )
    policy = site.FetchPolicy(args.connections, args.pause)
    site.fetch_pages(
        pending.where(pending.n_calls >= args.min_calls),
        args.landing,
        policy,
        since=datetime.now(UTC),
    )


@command("--data", "--warehouse", "--years", "--year", "--run-name", "--out")
def build(run: Run) -> None:
    """Rebuild the district map from the listings of --year, then load all levels."""
    data, args = run.data, run.args
    full_build.build_warehouse(
        data.entities,
        data.places,
        data.pages,
        run.warehouse,
        args.years,
        args.year,
        args.run_name,
    )
    run.emit(full_build.contents(run.warehouse.facts.read()))


@command("--data", "--warehouse", "--year", "--map-file")
def map_districts(run: Run) -> None:
    """Write the district code map from the provinces' listings."""
    path = run.args.map_file or run.warehouse.district_map_path
    district_map.build_district_map(
        run.data.pages, run.data.places, run.args.year, path, run.warehouse.quarantine
    )


@command("--data", "--warehouse")
def import_facts(run: Run) -> None:
    """Start the warehouse's fact table as a copy of an existing one."""
    run.warehouse.facts.import_rows(run.data.facts)


@command("--jdbc", "--connections", "--warehouse")
def import_database(run: Run) -> None:
    """Start the warehouse's fact table as a copy of one in a relational database."""
    facts = database.read_facts(
        run.spark,
        **_read_connection_settings(run.args.jdbc),
        connections=run.args.connections,
    )
    run.warehouse.facts.import_rows(facts)


@command(*_LOAD_OPTIONS, "--append")
def load(run: Run) -> None:
    """Load or refresh requests from their newest loadable pages."""
    load_fn = loads.append_load if run.args.append else loads.load_facts
    load_fn(run.request_grid, run.data.pages, run.warehouse)


@command(*_LOAD_OPTIONS)
def load_reports(run: Run) -> None:
    """Load each report with all its pages, from report_pages and continued_pages."""
    loads.load_paginated_reports(
        run.request_grid, run.data.pages, run.data.continued_pages, run.warehouse
    )


@command(*_LOAD_OPTIONS, "--out")
def resume(run: Run) -> None:
    """Load only the requests that the fact table lacks."""
    run.emit(loads.resume_load(run.request_grid, run.data.pages, run.warehouse))


@command("--warehouse")
def compact(run: Run) -> None:
    """Keep only the current row of each line in the fact table."""
    loads.compact(run.warehouse)


@command("--data", "--folder")
def salvage_rows(run: Run) -> None:
    """Write the good and the quarantined rows of all pages as two tables."""
    salvage.salvage_rows(run.data.pages, run.args.folder)


@command("--data", "--places", "--years", "--warehouse", "--folder", "--append")
def stage_csv(run: Run) -> None:
    """Stage the provinces' pages as CSV files."""
    province_grid = run.grid_of("province")
    csv_route.stage_csv(
        province_grid,
        run.data.pages,
        run.args.folder,
        run.warehouse.quarantine,
        run.args.append,
    )


@command("--folder", "--warehouse", "--out")
def load_csv(run: Run) -> None:
    """Append staged CSV files to the fact table, each whole or not at all."""
    run.emit(
        csv_route.bulk_load(
            text_files.read_staged_lines(run.spark, run.args.folder), run.warehouse
        )
    )


@command("--data", "--folder")
def export_csv(run: Run) -> None:
    """Export the current facts as yearly CSV folders."""
    csv_route.export_facts(run.data.facts, run.args.folder)


@command(*_LOAD_OPTIONS, "--folder")
def export_logs(run: Run) -> None:
    """Write what loads stored and rejected as text logs."""
    loads.export_logs(run.request_grid, run.warehouse, run.args.folder)


@command("--folder", "--out")
def import_logs(run: Run) -> None:
    """Turn log files into a table like run_log."""
    run.emit(text_files.read_log_lines(run.spark, run.args.folder))


@command(*_DOCUMENT_OPTIONS)
def export_documents(run: Run) -> None:
    """Overwrite the governments' JSON documents with the year's figures."""
    publishing.export_documents(
        run.request_grid, run.data.pages, run.documents, run.warehouse.quarantine
    )


@command(*_DOCUMENT_OPTIONS)
def rebuild_documents(run: Run) -> None:
    """Replace a whole folder by documents of the year's distinct, sorted records."""
    publishing.rebuild_documents(
        run.request_grid, run.data.pages, run.documents, run.warehouse.quarantine
    )


@command(*_DOCUMENT_OPTIONS)
def merge_documents(run: Run) -> None:
    """Add the year's absent records to the governments' JSON documents."""
    publishing.merge_documents(
        run.request_grid, run.data.pages, run.documents, run.warehouse.quarantine
    )


@command("--folder", "--warehouse")
def compact_documents(run: Run) -> None:
    """Keep only the last-added version of each line in the JSON documents."""
    publishing.compact_documents(run.documents, run.warehouse.quarantine)


@command("--data", "--folder")
def publish_history(run: Run) -> None:
    """Publish each government's whole history as one JSON document."""
    publishing.publish_history(run.data.facts, run.documents)


@command("--data", "--connection", "--connections", "--folder", "--out")
def publish_database(run: Run) -> None:
    """Append the facts to a relational database, and write a receipt per page to --folder."""
    run.emit(
        _summarize_by_status(
            database.publish_facts(
                run.data.facts_with_lineage, run.target_database, run.args.folder
            )
        )
    )


@command(*_LOAD_OPTIONS, "--connection", "--connections", "--out")
def load_database(run: Run) -> None:
    """Append each request's newest loadable page straight to a table in a relational database."""
    run.emit(
        _summarize_by_status(
            loads.load_database(
                run.request_grid, run.data.pages, run.target_database, run.warehouse
            )
        )
    )


@command(*_STREAM_OPTIONS, *_LOAD_OPTIONS, "--fold-every")
def stream_facts(run: Run) -> None:
    """Keep the fact table current as pages land."""
    run.follow(
        ingest.pages_to_facts(
            run.landing_pages, run.request_grid, run.warehouse, run.args.fold_every
        )
    )


@command(*_STREAM_OPTIONS, *_DOCUMENT_OPTIONS)
def stream_documents(run: Run) -> None:
    """Merge pages into the JSON documents as they land."""
    run.follow(
        ingest.pages_to_documents(
            run.landing_pages, run.request_grid, run.documents, run.warehouse.quarantine
        )
    )


@command(*_STREAM_OPTIONS, "--folder")
def stream_archive(run: Run) -> None:
    """Archive landing pages exactly once."""
    run.follow(
        ingest.pages_to_archive(
            run.landing_pages, ingest.open_archive_table(run.spark, run.args.folder)
        )
    )


@command(*_STREAM_OPTIONS, "--folder")
def stream_health(run: Run) -> None:
    """Keep a table of fetch results per hour."""
    run.follow(
        monitors.monitor_fetch_health(
            run.landing_pages, monitors.open_health_table(run.spark, run.args.folder)
        )
    )


@command(*_STREAM_OPTIONS, "--folder")
def stream_sessions(run: Run) -> None:
    """Keep a table of each department's crawl sessions."""
    run.follow(
        monitors.monitor_crawl_sessions(
            run.landing_pages, monitors.open_sessions_table(run.spark, run.args.folder)
        )
    )


@command(*_STREAM_OPTIONS, "--folder")
def stream_totals(run: Run) -> None:
    """Keep each government's yearly totals current as files of fact rows land."""
    run.follow(
        monitors.monitor_government_totals(
            read_file_stream(run.spark, run.args.landing, FACTS), run.args.folder
        )
    )


@command("--data", "--year", "--folder", "--out")
def forecast(run: Run) -> None:
    """Predict the year's spending per line; the model and its errors go to --folder."""
    run.emit(
        forecasts.forecast_spending(run.data.facts, run.args.year, run.args.folder)
    )


@command("--data", "--year", "--folder", "--out")
def score_risk(run: Run) -> None:
    """Score the year's projects for underspending; the model and its score go to --folder."""
    run.emit(
        forecasts.underspending_risk(run.data.facts, run.args.year, run.args.folder)
    )


@command("--data", "--folder", "--out")
def cluster(run: Run) -> None:
    """Group yearly budgets into types; the types' mean shares go to --folder."""
    run.emit(clustering.cluster_budgets(run.data.facts, run.args.folder))


@command()
def queries(_: Run) -> None:
    """List the ready-made queries."""
    for name, query_fn in discover_queries().items():
        params_help = "".join(
            f" [{parameter}={value}]"
            for parameter, value in get_query_parameters(query_fn).items()
        )
        print(f"{name:36}{query_fn.__doc__}{params_help}")


@command("name", "--data", "--set", "--out")
def query(run: Run) -> None:
    """Run a ready-made query."""
    query_fn = discover_queries()[run.args.name]
    params = get_query_parameters(query_fn)
    for name, _, value in (setting.partition("=") for setting in run.args.set):
        if name not in params:
            raise SystemExit(f"{run.args.name} has no parameter {name}")
        params[name] = type(params[name])(value)
    run.emit(query_fn(run.spark, run.args.data, **params))


@command("statement", "--data", "--out")
def sql(run: Run) -> None:
    """Run SQL over the folder's tables and the table function place_spending."""
    for name, table in run.data.tables().items():
        table.createOrReplaceTempView(name)
        if name == "budget_facts":
            lookup.register_sql_function(table)
    run.emit(run.spark.sql(run.args.statement))


def _summarize_by_status(receipts: DataFrame) -> DataFrame:
    return summarize(
        receipts,
        ["status"],
        n_pages="count(*)",
        n_rows="sum(n_rows)",
        n_inserted="sum(n_inserted)",
    )


def _read_connection_settings(path: str) -> dict:
    """Read connection settings from a JSON file to keep passwords off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(
        prog="erario", description="From budget report pages to a warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    with ExitStack() as exit_stack:
        args.command(Run(args, exit_stack))
