"""The collection service as a single stream: each micro-batch ingests new data and updates the statistics.

Statistics are updated incrementally, with a full recompute only on the first batch or after another job has
modified the store. Stored ids depend on the arrival order of captures, so timestamp ties are broken by poll id.
This gives the same statistics as ingesting all polls in one batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewell import schemas
from ratewell.jobs.ingest import (
    add_captures,
    add_polls,
    get_poll_request_ids,
    with_status_counts,
)
from ratewell.operators.history import good_rates
from ratewell.operators.request_reports import status_counts
from ratewell.settings import HISTORY_LENGTH, POLL_INTERVAL, TARGET_CURRENCIES
from ratewell.sources.captures import decode_capture_files
from ratewell.sources.rate_store import INGESTED_POLLS, REQUESTS, RESPONSES, TABLES
from ratewell.sources.store import Store, Table
from ratewell.sources.tables import spread
from ratewell.sources.text import with_file_metadata
from ratewell.streaming.collection import LATEST_REQUESTS, STATUS_COUNTS
from ratewell.streaming.runner import BatchHandler, start_stream

RECENT_RATES = Table("newest_rates", f"{schemas.RESPONSES_SCHEMA}, poll_id bigint")
LATEST_AUDIT_ROWS = Table(
    "newest_audit_rows", f"{LATEST_REQUESTS.schema}, poll_id bigint"
)
_STATISTICS_VERSION_KEY = "statistics_version"


def start_service(
    polls: DataFrame,
    path: str,
    targets: Sequence[str] = TARGET_CURRENCIES,
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Run the service on a stream of polls."""

    def ingest(store: Store, batch: DataFrame) -> None:
        add_polls(store, spread(batch), targets)

    return _start_service(polls, ingest, path, "service", interval)


def start_folder_service(
    spark: SparkSession,
    captures_folder: str,
    path: str,
    targets: Sequence[str] = TARGET_CURRENCIES,
    interval: timedelta | None = POLL_INTERVAL,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Run the service on JSON Lines files as they land in a folder. Malformed lines are quarantined."""

    def ingest(store: Store, batch: DataFrame) -> None:
        add_captures(store, decode_capture_files(batch), targets)

    lines = with_file_metadata(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            captures_folder
        )
    )
    return _start_service(lines, ingest, path, "folder_service", interval)


def read_statistics(store: Store) -> DataFrame:
    """Return the latest rates and status counts as of the service's last micro-batch."""
    return with_status_counts(
        store.read(RECENT_RATES), store.read(STATUS_COUNTS)
    ).orderBy("currency_code")


def _start_service(
    stream: DataFrame,
    ingest: BatchHandler,
    path: str,
    name: str,
    interval: timedelta | None,
) -> StreamingQuery:
    def process_batch(store: Store, batch: DataFrame) -> None:
        ingest(store, batch)
        _update_statistics(store)

    return start_stream(
        stream,
        process_batch,
        path,
        name,
        [*TABLES, RECENT_RATES, LATEST_AUDIT_ROWS, STATUS_COUNTS],
        interval,
    )


def _update_statistics(store: Store) -> None:
    read = store.read_unpublished
    if store.marks.get(_STATISTICS_VERSION_KEY) != store.version:
        read = store.read
        store.clear(RECENT_RATES)
        store.clear(LATEST_AUDIT_ROWS)
    requests = read(REQUESTS)
    poll_request_ids = get_poll_request_ids(read(INGESTED_POLLS))
    audit_rows = requests.select("id", "timestamp", "status").join(
        poll_request_ids.toDF("poll_id", "id"), "id", "left"
    )
    rates = good_rates(requests, read(RESPONSES)).join(
        poll_request_ids, "request_id", "left"
    )
    newest_first = (
        F.desc_nulls_first("timestamp"),
        F.desc_nulls_last("poll_id"),
        F.desc("id"),
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("currency_code").orderBy(*newest_first)
    )
    rates = store.read(RECENT_RATES).unionByName(rates)
    audit_rows = store.read(LATEST_AUDIT_ROWS).union(audit_rows)
    with store.in_parallel():
        store.replace(
            RECENT_RATES,
            rates.withColumn("recency", recency_rank).filter("recency = 1"),
        )
        store.replace(
            LATEST_AUDIT_ROWS, audit_rows.orderBy(*newest_first).limit(HISTORY_LENGTH)
        )
    store.replace(STATUS_COUNTS, status_counts(store.read(LATEST_AUDIT_ROWS)))
    store.marks[_STATISTICS_VERSION_KEY] = store.version + 1
