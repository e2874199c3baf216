"""Table definitions for the rate store."""

from pyspark.sql import DataFrame, SparkSession

from ratewell import schemas
from ratewell.sources.store import Store, Table

DAY_PARTITION_EXPR = "to_date(timestamp)"

REQUESTS = Table(
    "requests",
    schemas.REQUESTS_SCHEMA,
    DAY_PARTITION_EXPR,
    sort_by=("id",),
    id_column="id",
)
# This sort order lets a lookup by request id skip nearly all row groups and pages.
RESPONSES = Table(
    "responses",
    schemas.RESPONSES_SCHEMA,
    DAY_PARTITION_EXPR,
    sort_by=("request_id", "id"),
    id_column="id",
)

# Ingestion tracking tables, used to detect duplicates and reruns.
INGESTED_POLLS = Table(
    "ingested_polls",
    "poll_id bigint, requested_at timestamp_ntz, request_id bigint",
    "trunc(to_date(requested_at), 'month')",
    sort_by=("poll_id",),
)
STAGED_FINGERPRINTS = Table(
    "seen_offers",
    "table_name string, row_id bigint, fingerprint bigint, timestamp timestamp_ntz",
    DAY_PARTITION_EXPR,
    sort_by=("table_name", "row_id"),
)

# Quarantine tables: rejected records and their reject reasons.
REJECTED_LINES = Table(
    "refused_lines",
    "file_id string, line_no bigint, line string, reject_reason string",
    "pmod(xxhash64(file_id), 64)",
    sort_by=("file_id", "line_no"),
)
REJECTED_SNAPSHOTS = Table(
    "refused_snapshots",
    "poll_id bigint, request_id bigint, currency_code string, rate double, reject_reason string",
)
REJECTED_REQUESTS = Table(
    "refused_requests", f"{schemas.STAGED_REQUESTS_SCHEMA}, reject_reason string"
)
REJECTED_RATES = Table(
    "refused_rates", f"{schemas.STAGED_RATES_SCHEMA}, reject_reason string"
)
QUARANTINE_TABLES = (
    REJECTED_LINES,
    REJECTED_SNAPSHOTS,
    REJECTED_REQUESTS,
    REJECTED_RATES,
)

TABLES = (REQUESTS, RESPONSES, INGESTED_POLLS, STAGED_FINGERPRINTS, *QUARANTINE_TABLES)


def open_for_writing(spark: SparkSession, path: str) -> Store:
    """Open a rate store, creating its tables if they do not exist."""
    return Store(spark, path).create(*TABLES)


def read_stored_history(store: Store) -> tuple[DataFrame, DataFrame]:
    """Read ``(requests, responses)`` from a single version of the store."""
    return store.read(REQUESTS), store.read(RESPONSES)


def register_views(store: Store) -> None:
    """Register each table in this version of the store as a temporary view of the same name.

    Tables partitioned by day get an extra ``day`` column; filtering on it enables partition pruning.
    """
    for table in TABLES:
        df = (
            store.read_with_period(table, "day")
            if table.period == DAY_PARTITION_EXPR
            else store.read(table)
        )
        df.createOrReplaceTempView(table.name)
