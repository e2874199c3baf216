"""Delete, expire and compact stored rows.

Only the affected date partitions are rewritten, and both tables switch to their new files atomically. An
interrupted job therefore loses no rows and leaves no orphaned rates.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.functions.times import timestamp_literal, now
from ratewell.jobs.loading import stored_rows, exclude_existing_ids
from ratewell.operators.lookup import filter_by_ids
from ratewell.sources.files import Folder
from ratewell.sources.rate_store import (
    REQUESTS,
    RESPONSES,
    TABLES,
    open_for_writing,
    read_stored_history,
)
from ratewell.sources.scratch import broadcast_if_small, checkpoint
from ratewell.sources.store import PartitionValue, Store, Table

RETENTION = timedelta(days=90)


def cascade_delete(request_ids: DataFrame, store_path: str) -> Store:
    """Delete the requests listed in the ``request_id`` column, along with their rates in any partition."""
    store = Store(request_ids.sparkSession, store_path)
    requests, responses = read_stored_history(store)
    lookup_ids = checkpoint(request_ids.selectExpr("bigint(request_id)").distinct())
    requests_to_delete = checkpoint(
        filter_by_ids(requests.select("id", "timestamp"), "id", lookup_ids)
    )
    parent_ids = broadcast_if_small(requests_to_delete.selectExpr("id AS request_id"))
    rate_partitions = RESPONSES.periods_of(
        filter_by_ids(responses, "request_id", requests_to_delete.select("id"))
    )
    with store.in_parallel():
        _delete_by_keys(store, RESPONSES, parent_ids, rate_partitions)
        _delete_by_keys(
            store,
            REQUESTS,
            parent_ids.toDF("id"),
            REQUESTS.periods_of(requests_to_delete),
        )
    store.publish()
    return store


def expire_old_history(
    spark: SparkSession,
    store_path: str,
    archive_path: str,
    as_of: datetime | None = None,
    retention: timedelta = RETENTION,
) -> tuple[Store, Store]:
    """Move requests older than the retention period to an archive; return the store and the archive.

    Rates move with their parent request regardless of their timestamp; orphaned rates expire by their own timestamp.
    The archive is published first and skips existing ids, so a rerun completes an interrupted move.
    """
    if Folder(spark, archive_path).uri == Folder(spark, store_path).uri:
        raise ValueError(
            "The archive must be another store than the one being expired."
        )
    store = Store(spark, store_path)
    archive = open_for_writing(spark, archive_path)
    cutoff = (as_of or now(spark)) - retention

    def read_before_cutoff(table: Table) -> DataFrame:
        partitions = [
            day
            for day in store.periods(table)
            if day is not None and day <= cutoff.date()
        ]
        return store.read(table, partitions).filter(
            F.col("timestamp") < timestamp_literal(cutoff)
        )

    requests, responses = read_stored_history(store)
    expired_requests = read_before_cutoff(REQUESTS)
    child_rates = responses.join(
        expired_requests.selectExpr("id AS request_id"), "request_id", "left_semi"
    )
    orphans = read_before_cutoff(RESPONSES).join(
        requests.selectExpr("id AS request_id"), "request_id", "left_anti"
    )
    expired = [
        (REQUESTS, expired_requests),
        (RESPONSES, checkpoint(child_rates.unionByName(orphans))),
    ]
    to_archive = [(table, df, table.periods_of(df)) for table, df in expired]

    with archive.in_parallel():
        for table, df, partitions in to_archive:
            archive.append(table, exclude_existing_ids(df, archive, table, partitions))
    archive.publish()
    with store.in_parallel():
        for table, df, partitions in to_archive:
            _delete_by_keys(
                store, table, broadcast_if_small(df.select("id")), partitions
            )
    store.publish()
    return store, archive


def retention_row_counts(store: Store, archive: Store) -> DataFrame:
    """Count the retained and archived rows per table and day."""
    retained = stored_rows(store).withColumn("archived", F.lit(False))
    archived = stored_rows(archive).withColumn("archived", F.lit(True))
    return (
        retained.unionByName(archived)
        .groupBy("table_name", F.to_date("timestamp").alias("date"))
        .agg(
            F.count_if(~F.col("archived")).alias("kept_rows"),
            F.count_if("archived").alias("archived_rows"),
        )
    )


def compact_rates(spark: SparkSession, store_path: str) -> Store:
    """Compact each day's rate files and deduplicate by request and currency code, keeping the highest id."""
    store = Store(spark, store_path)
    # Rates with a null request_id are never duplicates, so each gets its own grouping key.
    null_request_key = F.when(F.col("request_id").isNull(), F.col("id")).alias("alone")
    deduplicated = (
        store.read(RESPONSES)
        .groupBy("request_id", "currency_code", null_request_key)
        .agg(
            F.max("id").alias("id"),
            *[F.max_by(name, "id").alias(name) for name in ("rate", "timestamp")]
        )
    )
    store.replace(RESPONSES, deduplicated)
    store.publish()
    return store


def compact_small_files(
    spark: SparkSession, store_path: str, tables: Iterable[Table] = TABLES
) -> Store:
    """Compact each partition fragmented by multiple appends, skipping any ``tables`` that are not in the store."""
    store = Store(spark, store_path)
    for table in filter(store.holds, tables):
        fragmented_partitions = store.scattered_periods(table)
        if fragmented_partitions:
            store.replace(
                table, store.read(table, fragmented_partitions), fragmented_partitions
            )
    store.publish()
    return store


def _delete_by_keys(
    store: Store, table: Table, keys: DataFrame, partitions: set[PartitionValue]
) -> None:
    if partitions:
        store.replace(
            table,
            store.read(table, partitions).join(keys, keys.columns, "left_anti"),
            partitions,
        )
