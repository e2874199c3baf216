"""Create a store, load historical data into it, and validate and append staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.functions.numbers import to_storable_rate
from ratewell.operators.integrity import (
    validate_rates,
    validate_requests,
    propagate_batch_rejections,
    union_tables,
)
from ratewell.operators.sequence import with_row_number
from ratewell.sources.rate_store import (
    QUARANTINE_TABLES,
    REJECTED_RATES,
    REJECTED_REQUESTS,
    REQUESTS,
    RESPONSES,
    STAGED_FINGERPRINTS,
    open_for_writing,
    read_stored_history,
)
from ratewell.sources.scratch import broadcast_if_small, checkpoint
from ratewell.sources.store import PartitionValue, Store, Table, conform_to_schema


def create_tables(spark: SparkSession, store_path: str) -> Store:
    """Create the store's tables if they do not exist; existing tables keep their schema and rows."""
    store = open_for_writing(spark, store_path)
    store.publish()
    return store


def load_history(
    spark: SparkSession,
    store_path: str,
    requests: DataFrame | None = None,
    responses: DataFrame | None = None,
) -> Store:
    """Load historical data that has already been validated, skipping rows whose id exists in the store."""
    store = open_for_writing(spark, store_path)
    with store.in_parallel():
        for table, df in ((REQUESTS, requests), (RESPONSES, responses)):
            if df is not None:
                store.append(table, exclude_existing_ids(df, store, table))
    store.publish()
    return store


def exclude_existing_ids(
    df: DataFrame,
    store: Store,
    table: Table,
    partitions: set[PartitionValue] | None = None,
) -> DataFrame:
    """Return the rows whose id is not in the table, checking only ``partitions`` if given."""
    return (
        df.join(store.read(table, partitions), "id", "left_anti")
        if store.paths(table, partitions)
        else df
    )


def append_requests(staged_requests: DataFrame, store_path: str) -> DataFrame:
    """Append the staged audit rows that pass validation, quarantine the rest, and return the accepted rows.

    A missing ``id`` column is filled with the next available ids, and a missing ``timestamp`` column with the
    current time. The append is idempotent only if the input supplies its own ids.
    """
    store = open_for_writing(staged_requests.sparkSession, store_path)
    validated = checkpoint(
        validate_requests(
            _with_defaults(staged_requests, store, REQUESTS), store.read(REQUESTS)
        )
    )
    return _publish_validated_rows(
        store, validated, _filter_accepted(validated), REQUESTS, REJECTED_REQUESTS
    )


def append_rates(staged_rates: DataFrame, store_path: str) -> DataFrame:
    """Append or quarantine each request's staged rates as one batch; return the accepted rates.

    The parent requests must already be in the store. Missing columns are filled as in :func:`append_requests`.
    """
    store = open_for_writing(staged_rates.sparkSession, store_path)
    validated = _validate_batches(
        _with_defaults(staged_rates, store, RESPONSES), *read_stored_history(store)
    )
    return _publish_validated_rows(
        store,
        validated,
        _round_rates(_filter_accepted(validated)),
        RESPONSES,
        REJECTED_RATES,
    )


def preview_appends(
    requests: DataFrame,
    responses: DataFrame,
    staged_requests: DataFrame,
    staged_rates: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Dry-run both appends, returning all requests and the newly accepted rates without writing to a store."""
    new_requests = checkpoint(
        _filter_accepted(validate_requests(staged_requests, requests))
    )
    all_requests = requests.unionByName(new_requests)
    return all_requests, _round_rates(
        _filter_accepted(_validate_batches(staged_rates, all_requests, responses))
    )


def stored_rows(store: Store) -> DataFrame:
    """Return the union of both tables, with each row labelled by ``table_name``."""
    requests, responses = read_stored_history(store)
    return union_tables(requests=requests, responses=responses)


def daily_reconciliation_stats(store: Store) -> DataFrame:
    """Return the row count, id range and rate sum per table and day, for reconciling a store with its source."""
    return (
        stored_rows(store)
        .groupBy("table_name", F.to_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(F.col("rate").cast("decimal(28,8)")).alias("rate_sum"),
        )
    )


def quarantine_summary(store: Store) -> DataFrame:
    """Count the rows in each quarantine table by reject reason."""
    reasons = {
        table.name: store.read(table).select("reject_reason")
        for table in QUARANTINE_TABLES
    }
    return (
        union_tables(**reasons)
        .groupBy("table_name", "reject_reason")
        .count()
        .orderBy("table_name", "reject_reason")
    )


def _with_defaults(staged: DataFrame, store: Store, table: Table) -> DataFrame:
    if "id" not in staged.columns:
        next_id = F.col("serial") + store.highest_id(table)
        staged = checkpoint(
            with_row_number(staged, "row_id").withColumn("id", next_id).drop("serial")
        )
    return (
        staged
        if "timestamp" in staged.columns
        else staged.withColumn("timestamp", F.localtimestamp())
    )


def _validate_batches(
    staged_rates: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    validated_rates = checkpoint(validate_rates(staged_rates, responses, requests))
    return checkpoint(propagate_batch_rejections(validated_rates))


def _filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull()).drop(
        "row_id", "reject_reason"
    )


def _round_rates(rates: DataFrame) -> DataFrame:
    return rates.withColumn("rate", to_storable_rate(F.col("rate")))


def _publish_validated_rows(
    store: Store,
    validated: DataFrame,
    accepted: DataFrame,
    table: Table,
    quarantine: Table,
) -> DataFrame:
    """Publish the accepted and rejected rows atomically.

    A rerun rejects every row, because the accepted ids already exist by then. Staged rows are therefore tracked by
    fingerprint, and a row can only be quarantined on its first submission. A resubmitted row has the same timestamp
    as the original, so only the date partitions of the rejected rows are read.
    """
    # Hashing skips nulls, so hash the rows as JSON, which pairs each value with its column name.
    row_json = F.to_json(
        F.struct(*[name for name in validated.columns if name != "reject_reason"])
    )
    fingerprinted = validated.withColumns(
        {"table_name": F.lit(table.name), "fingerprint": F.xxhash64(row_json)}
    )
    join_keys = ["table_name", "row_id", "fingerprint"]
    is_rejected = F.col("reject_reason").isNotNull()
    newly_rejected = fingerprinted.filter(is_rejected)
    if store.periods(STAGED_FINGERPRINTS):
        seen = store.read(
            STAGED_FINGERPRINTS, STAGED_FINGERPRINTS.periods_of(newly_rejected)
        ).filter(F.col("table_name") == table.name)
        duplicates = seen.join(
            broadcast_if_small(newly_rejected.select(join_keys)), join_keys, "left_semi"
        )
        newly_rejected = newly_rejected.join(duplicates, join_keys, "left_anti")
    with store.in_parallel():
        store.append(table, accepted)
        store.append(quarantine, newly_rejected)
        store.append(
            STAGED_FINGERPRINTS,
            fingerprinted.filter(~is_rejected).unionByName(newly_rejected),
        )
    store.publish()
    return conform_to_schema(accepted, table.schema)
