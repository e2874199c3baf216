"""Standalone streams for each part of the collection service: ingestion, latest rates and status counts."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewell import schemas
from ratewell.jobs.ingest import add_polls
from ratewell.operators import payloads
from ratewell.operators.request_reports import newest_requests, status_counts
from ratewell.settings import HISTORY_LENGTH, POLL_INTERVAL, TARGET_CURRENCIES
from ratewell.sources import rate_store
from ratewell.sources.store import Store, Table
from ratewell.sources.tables import spread
from ratewell.streaming.runner import start_stream

LATEST_RATES = Table(
    "latest_rates",
    f"currency_code string, rate {schemas.RATE_TYPE}, timestamp timestamp_ntz, poll_id bigint",
)
LATEST_REQUESTS = Table(
    "newest_requests", "id bigint, timestamp timestamp_ntz, status string"
)
STATUS_COUNTS = Table("status_counts", "success_count bigint, error_count bigint")


def start_ingest(
    polls: DataFrame,
    path: str,
    targets: Sequence[str] = TARGET_CURRENCIES,
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Ingest a stream of polls into a rate store, deduplicating polls across batches."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        add_polls(store, spread(batch), targets)

    return start_stream(
        polls, process_batch, path, "ingest", rate_store.TABLES, interval
    )


def start_latest_rates(
    polls: DataFrame,
    path: str,
    targets: Sequence[str] = TARGET_CURRENCIES,
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain ``latest_rates`` with each target currency's latest rate that passes store validation."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        existing = store.read(LATEST_RATES)
        new_rates = payloads.rounded_rates(
            payloads.decode_polls(spread(batch), targets)
        ).filter("NOT batch_refused")
        latest_rates = (
            existing.unionByName(new_rates.select(*existing.columns))
            .groupBy("currency_code")
            .agg(F.max(F.struct("timestamp", "poll_id", "rate")).alias("newest"))
        )
        store.replace(LATEST_RATES, latest_rates.select("currency_code", "newest.*"))

    return start_stream(
        polls, process_batch, path, "latest_rates", [LATEST_RATES], interval
    )


def start_status_counts(
    requests: DataFrame,
    path: str,
    limit: int = HISTORY_LENGTH,
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain ``status_counts`` over the latest ``limit`` audit rows. Only those rows are kept as state."""
    process_batch = partial(merge_status_counts, limit=limit)
    return start_stream(
        requests,
        process_batch,
        path,
        "status_counts",
        [LATEST_REQUESTS, STATUS_COUNTS],
        interval,
    )


def merge_status_counts(
    store: Store, requests: DataFrame, limit: int = HISTORY_LENGTH
) -> None:
    """Merge new audit rows into the stored latest requests and recompute the status counts."""
    existing = store.read(LATEST_REQUESTS)
    store.replace(
        LATEST_REQUESTS,
        newest_requests(
            existing.unionByName(requests.select(*existing.columns)), limit
        ),
    )
    store.replace(STATUS_COUNTS, status_counts(store.read(LATEST_REQUESTS), limit))
