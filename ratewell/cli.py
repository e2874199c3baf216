"""Collect, store and analyse exchange-rate snapshots with Spark."""

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratewell import plans, schemas
from ratewell.functions.times import now
from ratewell.jobs import (
    derived,
    ingest,
    loading,
    lookups,
    maintenance,
    publishing,
    sync,
)
from ratewell.session import build_session
from ratewell.settings import POLL_INTERVAL, TARGET_CURRENCIES
from ratewell.sources.captures import read_captures, get_valid_polls
from ratewell.sources.external import Source, load_source, parse_source
from ratewell.sources.rate_store import TABLES, register_views
from ratewell.sources.store import Store
from ratewell.sources.tables import read_staged
from ratewell.sources.text import read_lines
from ratewell.streaming import delivery, rates, service

# Read database credentials from environment variables to keep them off the command line.
_JDBC_ENV_VARS = {"user": "RATEWELL_DB_USER", "password": "RATEWELL_DB_PASSWORD"}
_MAX_DISPLAY_ROWS = 100
# Every table that jobs and streams append to.
_COMPACTABLE_TABLES = (
    *TABLES,
    derived.COUNTED_RATES,
    sync.CHANGE_LOG,
    rates.SEEN_QUOTES,
    rates.QUOTED_WEEKS,
    delivery.DELIVERIES,
    delivery.JOIN_BUFFER,
)


def init(spark: SparkSession, store: str) -> None:
    """Create the store's tables if they do not exist."""
    loading.create_tables(spark, store)


def load(spark: SparkSession, source: Source, store: str) -> DataFrame:
    """Load historical data into the store and show daily reconciliation statistics."""
    loaded = loading.load_history(
        spark, store, *load_source(spark, source, stable=True)
    )
    return loading.daily_reconciliation_stats(loaded).orderBy("table_name", "date")


def add(
    spark: SparkSession,
    captures: str,
    store: str,
    targets: Sequence[str],
    parquet: bool,
) -> None:
    """Ingest captured polls that are not yet in the store."""
    if parquet:
        ingest.ingest(_read_valid_polls(spark, captures, parquet), store, targets)
    else:
        ingest.ingest_folder(spark, captures, store, targets)


def cycle(
    spark: SparkSession,
    captures: str,
    store: str,
    targets: Sequence[str],
    parquet: bool,
) -> DataFrame:
    """Run one collection cycle: ingest new polls, then show statistics."""
    add(spark, captures, store, targets, parquet)
    return stats(spark, store)


def stream(
    spark: SparkSession,
    captures: str,
    store: str,
    targets: Sequence[str],
    parquet: bool,
    minutes: float,
    once: bool,
) -> DataFrame:
    """Ingest new captures immediately and then at each trigger interval, showing statistics after each batch."""
    trigger_interval = None if once else timedelta(minutes=minutes)
    if parquet:
        polls = spark.readStream.schema(schemas.POLLS_SCHEMA).parquet(captures)
        streaming_query = service.start_service(polls, store, targets, trigger_interval)
    else:
        streaming_query = service.start_folder_service(
            spark, captures, store, targets, trigger_interval
        )
    last_shown_batch_id = None
    while not streaming_query.awaitTermination(1):
        progress = streaming_query.lastProgress
        if (
            trigger_interval
            and progress
            and progress.numInputRows
            and progress.batchId != last_shown_batch_id
        ):
            last_shown_batch_id = progress.batchId
            service.read_statistics(Store(spark, store)).show(
                _MAX_DISPLAY_ROWS, truncate=False
            )
    return service.read_statistics(Store(spark, store))


def backfill(
    spark: SparkSession, captures: str, store: str, codes: Sequence[str], parquet: bool
) -> None:
    """Backfill additional currencies from the payloads of previously ingested polls."""
    ingest.backfill_targets(_read_valid_polls(spark, captures, parquet), store, codes)


def append(spark: SparkSession, staged: str, store: str) -> None:
    """Validate and append staged requests, then staged rates."""
    staged_requests, staged_rates = read_staged(spark, staged)
    print(
        f"Accepted {loading.append_requests(staged_requests, store).count()} requests."
    )
    print(f"Accepted {loading.append_rates(staged_rates, store).count()} rates.")


def delete(spark: SparkSession, request_ids: str, store: str) -> None:
    """Delete the given requests and their rates."""
    maintenance.cascade_delete(_read_request_ids(spark, request_ids), store)


def lookup(spark: SparkSession, request_ids: str, store: str) -> DataFrame:
    """Show the given requests and their rates."""
    return lookups.lookup_requests_with_rates(
        Store(spark, store), _read_request_ids(spark, request_ids)
    )


def between(
    spark: SparkSession, store: str, start: datetime, end: datetime
) -> DataFrame:
    """Show the audit rows and rates in a time range."""
    return lookups.read_time_range(Store(spark, store), start, end)


def mirror(spark: SparkSession, source: Source, store: str) -> None:
    """Sync a store with a source, logging inserted and deleted rows."""
    sync.sync_replica(spark, source, store)


def expire(
    spark: SparkSession, store: str, archive: str, as_of: datetime | None, days: int
) -> None:
    """Move requests older than the retention period, with their rates, to an archive."""
    maintenance.expire_old_history(spark, store, archive, as_of, timedelta(days=days))


def compact(spark: SparkSession, store: str, drop_copies: bool) -> None:
    """Compact small files in a rate store or a streaming output directory."""
    if drop_copies:
        maintenance.compact_rates(spark, store)
    maintenance.compact_small_files(spark, store, _COMPACTABLE_TABLES)


def unused(spark: SparkSession, store: str) -> None:
    """List paths no longer referenced by the latest version of a store or output directory."""
    for path in Store(spark, store).unused_paths():
        print(path)


def stats(spark: SparkSession, store: str) -> DataFrame:
    """Show the latest rates and the status counts of the most recent requests."""
    return ingest.store_statistics(Store(spark, store))


def refused(spark: SparkSession, store: str) -> DataFrame:
    """Count quarantined rows by table and reason."""
    return loading.quarantine_summary(Store(spark, store))


def sql(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run Spark SQL over the store's tables."""
    register_views(Store(spark, store))
    return spark.sql(statement)


def publish(
    spark: SparkSession, source: Source, output: str, as_of: datetime | None
) -> DataFrame:
    """Write the ten standard reports as tables."""
    return publishing.publish_reports(spark, source, output, as_of)


def export(spark: SparkSession, source: Source, output: str) -> None:
    """Export the request and response tables to Parquet."""
    publishing.export_tables(spark, source, output)
    locate(spark, output)


def snapshots(
    spark: SparkSession, source: Source, output: str, targets: Sequence[str]
) -> None:
    """Export CSV with one row per successful poll and one column per target currency."""
    publishing.export_snapshots(*load_source(spark, source), output, targets)
    locate(spark, output)


def logs(spark: SparkSession, log_folder: str, output: str) -> None:
    """Parse collector log files into structured tables."""
    publishing.publish_service_log(read_lines(spark, log_folder), output)
    locate(spark, output)


def locate(spark: SparkSession, store: str) -> None:
    """List the directories containing the current data files of a store or published output."""
    for path in Store(spark, store).current_paths():
        print(path)


def query(
    spark: SparkSession, name: str, data: str, as_of: datetime | None, save: str | None
) -> DataFrame:
    """Run a predefined query."""
    query_fn = plans.catalog()[name]
    as_of_kwargs = (
        {"as_of": as_of or now(spark)}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    result = query_fn(spark, data, **as_of_kwargs)
    return (
        publishing.publish_tables(spark, save, {name: result})[name] if save else result
    )


_COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "init": init,
    "load": load,
    "ingest": add,
    "cycle": cycle,
    "stream": stream,
    "backfill": backfill,
    "append": append,
    "delete": delete,
    "lookup": lookup,
    "between": between,
    "sync": mirror,
    "expire": expire,
    "compact": compact,
    "unused": unused,
    "stats": stats,
    "refused": refused,
    "sql": sql,
    "publish": publish,
    "export": export,
    "snapshots": snapshots,
    "logs": logs,
    "locate": locate,
    "query": query,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    command = _COMMANDS[args.pop("command")]
    max_rows = args.pop("rows")
    result = command(SparkSession.getActiveSession() or build_session(), **args)
    if result is not None:
        result.show(max_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, deriving each subcommand's arguments from its function signature."""
    arg_specs = {
        "store": {"help": "folder of the store"},
        "source": {
            "type": _resolve_source,
            "help": "store:PATH, catalog:DATABASE, jdbc:URL or a folder of Parquet tables",
        },
        "captures": {"help": "folder of capture files"},
        "staged": {
            "help": "folder with staged_requests.parquet and staged_rates.parquet"
        },
        "request_ids": {"help": "Parquet table with a column request_id"},
        "start": {
            "type": datetime.fromisoformat,
            "help": "the first instant of the period",
        },
        "end": {
            "type": datetime.fromisoformat,
            "help": "the first instant after the period",
        },
        "archive": {"help": "folder of the archive"},
        "output": {"help": "folder to publish to"},
        "log_folder": {"help": "folder of log files"},
        "statement": {"help": "a SELECT statement"},
        "codes": {"nargs": "+", "help": "the currencies to add"},
        "name": {
            "choices": sorted(plans.catalog()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "data": {"help": "a store, or a folder of <table>.parquet inputs"},
        "--targets": {
            "nargs": "+",
            "default": TARGET_CURRENCIES,
            "help": "the currencies to keep (default: %(default)s)",
        },
        "--parquet": {
            "action": "store_true",
            "help": "the captures are Parquet and not JSON lines",
        },
        "--minutes": {
            "type": float,
            "default": POLL_INTERVAL.seconds / 60,
            "help": "interval (default: %(default)s)",
        },
        "--once": {
            "action": "store_true",
            "help": "stop when all landed captures are ingested",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "the reporting time (default: now)",
        },
        "--days": {
            "type": int,
            "default": maintenance.RETENTION.days,
            "help": "days to keep (default: %(default)s)",
        },
        "--drop-copies": {
            "action": "store_true",
            "help": "also drop currencies stored twice for one request",
        },
        "--save": {"help": "folder to publish the whole result to"},
    }
    flags_by_param = {
        flag.removeprefix("--").replace("-", "_"): flag for flag in arg_specs
    }
    parser = argparse.ArgumentParser(prog="ratewell", description=__doc__)
    parser.add_argument(
        "--rows",
        type=int,
        default=_MAX_DISPLAY_ROWS,
        help="result rows to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for param in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(
                flags_by_param[param], **arg_specs[flags_by_param[param]]
            )
    return parser


def _resolve_source(setting: str) -> Source:
    return parse_source(
        setting,
        {
            key: os.environ[name]
            for key, name in _JDBC_ENV_VARS.items()
            if name in os.environ
        },
    )


def _read_request_ids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS["request_deletes"]).parquet(path)


def _read_valid_polls(spark: SparkSession, captures: str, parquet: bool) -> DataFrame:
    if parquet:
        return spark.read.schema(schemas.POLLS_SCHEMA).parquet(captures)
    return get_valid_polls(read_captures(spark, captures))
