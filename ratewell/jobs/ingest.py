"""Ingest captured polls into the store as audit rows and rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.functions.numbers import to_storable_rate
from ratewell.operators import payloads
from ratewell.operators.rate_reports import latest_rates
from ratewell.operators.request_reports import status_counts
from ratewell.operators.sequence import with_row_number
from ratewell.settings import TARGET_CURRENCIES
from ratewell.sources.captures import get_invalid_lines, read_captures, get_valid_polls
from ratewell.sources.rate_store import (
    INGESTED_POLLS,
    REJECTED_LINES,
    REJECTED_SNAPSHOTS,
    REQUESTS,
    RESPONSES,
    open_for_writing,
    read_stored_history,
)
from ratewell.sources.scratch import checkpoint
from ratewell.sources.store import Store, conform_to_schema, collect_distinct_dates


def ingest(
    polls: DataFrame, store_path: str, targets: Sequence[str] = TARGET_CURRENCIES
) -> Store:
    """Ingest polls that are not yet in the store, creating its tables if they do not exist."""
    store = open_for_writing(polls.sparkSession, store_path)
    add_polls(store, polls, targets)
    store.publish()
    return store


def ingest_folder(
    spark: SparkSession,
    captures_dir: str,
    store_path: str,
    targets: Sequence[str] = TARGET_CURRENCIES,
) -> Store:
    """Ingest a directory of JSON Lines capture files like :func:`ingest`, quarantining invalid lines."""
    store = open_for_writing(spark, store_path)
    add_captures(store, read_captures(spark, captures_dir), targets)
    store.publish()
    return store


def run_collection_cycle(
    polls: DataFrame, store_path: str, targets: Sequence[str] = TARGET_CURRENCIES
) -> DataFrame:
    """Ingest new polls and return statistics for the updated store."""
    return store_statistics(ingest(polls, store_path, targets))


def store_statistics(store: Store) -> DataFrame:
    """Return the latest rates with status counts for the most recent audit rows and each table's row count."""
    requests, responses = read_stored_history(store)
    tables_to_count = {"request_rows": requests, "response_rows": responses}
    return with_status_counts(
        latest_rates(requests, responses), status_counts(requests)
    ).withColumns(
        {name: df.select(F.count("*")).scalar() for name, df in tables_to_count.items()}
    )


def with_status_counts(rates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the success and error counts from the single-row ``counts`` DataFrame to each rate."""
    counts_struct = counts.select(F.struct("success_count", "error_count")).scalar()
    return rates.withColumn("outcomes", counts_struct).select(
        "currency_code", "rate", "timestamp", "outcomes.*"
    )


def add_captures(
    store: Store, captures: DataFrame, targets: Sequence[str] = TARGET_CURRENCIES
) -> None:
    """Write valid captures as polls and quarantine the rest. The caller must publish the store."""
    quarantine_lines(store, captures)
    add_polls(store, get_valid_polls(captures), targets)


def quarantine_lines(store: Store, captures: DataFrame) -> None:
    """Record the position, raw text and error of each invalid capture line that is not already quarantined."""
    invalid_lines = checkpoint(
        conform_to_schema(get_invalid_lines(captures), REJECTED_LINES.schema)
    )
    scan_bounds = invalid_lines.agg(
        F.collect_set(F.expr(REJECTED_LINES.period)), F.min("file_id"), F.max("file_id")
    )
    partitions, min_file_id, max_file_id = scan_bounds.first()
    if partitions:
        existing_lines = store.read(REJECTED_LINES, partitions).filter(
            F.col("file_id").between(min_file_id, max_file_id)
        )
        store.append(
            REJECTED_LINES,
            invalid_lines.join(existing_lines, invalid_lines.columns, "left_anti"),
        )


def add_polls(
    store: Store, polls: DataFrame, targets: Sequence[str] = TARGET_CURRENCIES
) -> None:
    """Append requests, then rates, for new polls matching ``payloads.ADMITTED``. The caller must publish the store.

    New ids continue from the maximum stored ids in ``poll_id`` order. If any rate does not fit the store's rate
    type, the whole snapshot is quarantined, but its success audit row is still written.
    """
    decoded = checkpoint(
        payloads.decode_polls(polls.filter(payloads.ADMITTED), targets).drop("missing")
    )
    new_polls = decoded
    if store.periods(INGESTED_POLLS):
        new_polls = decoded.join(
            _read_ledger_for_polls(store, decoded), "poll_id", "left_anti"
        )
    max_request_id = store.highest_id(REQUESTS)
    max_rate_id = store.highest_id(RESPONSES)
    numbered_polls = checkpoint(with_row_number(new_polls, "poll_id", like=decoded))
    numbered_polls = numbered_polls.withColumn(
        "request_id", payloads.outcome_id(max_request_id)
    )
    rates = payloads.rate_rows(
        numbered_polls, "request_id", width=len(targets), after_id=max_rate_id
    )

    store.append(
        REQUESTS, payloads.request_log(numbered_polls, after_id=max_request_id)
    )
    if store.highest_id(REQUESTS) == max_request_id:
        return
    with store.in_parallel():
        store.append(RESPONSES, rates.filter(~F.col("batch_refused")))
        store.append(
            REJECTED_SNAPSHOTS, payloads.refused_rates(numbered_polls, "request_id")
        )
        store.append(INGESTED_POLLS, numbered_polls)


def backfill_targets(
    polls: DataFrame, store_path: str, new_targets: Sequence[str]
) -> Store:
    """Backfill additional currencies from retained payloads for every ingested poll that has stored rates.

    Missing, invalid or already stored currencies are skipped individually. Existing rows are not modified.
    """
    store = Store(polls.sparkSession, store_path)
    decoded = checkpoint(
        payloads.decode_polls(polls.filter(payloads.ANSWERED), new_targets)
    )
    target_code = F.when(
        F.col("currency_code").isin(*new_targets), F.col("currency_code")
    )
    existing_codes = (
        store.read(
            RESPONSES, collect_distinct_dates(decoded, F.to_date("completed_at"))
        )
        .groupBy("request_id")
        .agg(F.collect_set(target_code).alias("held"))
    )
    missing_rates = (
        decoded.join(_read_ledger_for_polls(store, decoded), "poll_id")
        .join(existing_codes, "request_id")
        .select(
            "request_id",
            "held",
            F.col("completed_at").alias("timestamp"),
            F.inline("rates"),
        )
        .withColumn("rate", to_storable_rate(F.col("rate")))
        .filter(
            F.col("rate").isNotNull()
            & ~F.array_contains("held", F.col("currency_code"))
        )
        .drop("held")
    )
    numbered_rates = with_row_number(checkpoint(missing_rates), "request_id", "pos")
    store.append(
        RESPONSES,
        numbered_rates.withColumn("id", F.col("serial") + store.highest_id(RESPONSES)),
    )
    store.publish()
    return store


def get_poll_request_ids(ledger: DataFrame) -> DataFrame:
    """Return ``poll_id`` and ``request_id`` for both audit rows of each poll in the ingestion ledger."""
    request_ids = F.array(F.col("request_id") - 1, F.col("request_id"))
    return ledger.select("poll_id", F.explode(request_ids).alias("request_id"))


def read_ingested_rows(store: Store) -> DataFrame:
    """Left join the requests created from polls to their rates. A request without rates appears once.

    Each poll has only a few rates, so a plain outer join is sufficient and each table is scanned once.
    """
    requests, responses = read_stored_history(store)
    renamed_requests = requests.withColumnsRenamed(
        {"id": "request_id", "timestamp": "request_time"}
    )
    poll_requests = get_poll_request_ids(store.read(INGESTED_POLLS)).join(
        renamed_requests, "request_id"
    )
    return poll_requests.join(
        responses.withColumnRenamed("timestamp", "rate_timestamp"), "request_id", "left"
    ).select(
        "poll_id",
        "status",
        "currency_code",
        "request_id",
        "request_time",
        "request_type",
        "error_message",
        "rate",
        "rate_timestamp",
    )


def _read_ledger_for_polls(store: Store, polls: DataFrame) -> DataFrame:
    """Read the ingestion ledger, pruned to the partitions and id range of the given polls.

    Pruning is safe because a duplicate poll has the same id and ``requested_at`` as the original.
    """
    scan_bounds = polls.agg(
        F.collect_set(F.expr(INGESTED_POLLS.period)), F.min("poll_id"), F.max("poll_id")
    )
    months, min_id, max_id = scan_bounds.first()
    return (
        store.read(INGESTED_POLLS, months)
        .filter(F.col("poll_id").between(min_id, max_id))
        .drop("requested_at")
    )
