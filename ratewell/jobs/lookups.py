"""Look up rows in a store by time range or id without a full scan."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.functions.times import MICROSECOND, timestamp_literal
from ratewell.operators.integrity import union_tables
from ratewell.operators.lookup import filter_by_ids
from ratewell.sources.rate_store import REQUESTS, RESPONSES
from ratewell.sources.scratch import checkpoint
from ratewell.sources.store import Store, Table


def read_time_range(store: Store, start: datetime, end: datetime) -> DataFrame:
    """Return rows of both tables with a timestamp in ``[start, end)``, listing only the matching date partitions."""
    in_range = (F.col("timestamp") >= timestamp_literal(start)) & (
        F.col("timestamp") < timestamp_literal(end)
    )

    def read_partitions(table: Table) -> DataFrame:
        partitions = filter(None, store.periods(table) if start < end else ())
        return store.read(
            table,
            [
                day
                for day in partitions
                if start.date() <= day <= (end - MICROSECOND).date()
            ],
        )

    return union_tables(
        requests=read_partitions(REQUESTS), responses=read_partitions(RESPONSES)
    ).filter(in_range)


def lookup_requests_with_rates(store: Store, request_ids: DataFrame) -> DataFrame:
    """For each ``request_id``, return one row per rate across all dates, or a single row if it has no rates.

    ``found`` indicates whether the request itself exists in the store. Ids are deduplicated and nulls are ignored.
    """
    lookup_ids = checkpoint(
        request_ids.select(F.col("request_id").cast("bigint")).dropna().distinct()
    )
    requests = filter_by_ids(store.read(REQUESTS), "id", lookup_ids).selectExpr(
        "id AS request_id",
        "true AS found",
        "timestamp AS request_time",
        "request_type",
        "status",
        "error_message",
    )
    rates = filter_by_ids(store.read(RESPONSES), "request_id", lookup_ids).selectExpr(
        "request_id",
        "id AS response_id",
        "currency_code",
        "rate",
        "timestamp AS rate_timestamp",
    )
    # Keep the rates on the left of the outer join so Spark can split the skewed partition of a request with many rates.
    ids_without_rates = lookup_ids.join(
        rates.select("request_id").distinct(), "request_id", "left_anti"
    )
    return (
        rates.unionByName(ids_without_rates, allowMissingColumns=True)
        .join(requests, "request_id", "left")
        .withColumn("found", F.col("found").isNotNull())
        .select(
            "request_id",
            "response_id",
            *requests.columns[1:],
            "currency_code",
            "rate",
            "rate_timestamp"
        )
    )
