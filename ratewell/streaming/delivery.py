"""Join the audit and rate streams to find successful requests whose rates missed the deadline.

Spark's stream-stream outer join requires a watermark, which drops late rows and withholds unmatched rows at the
end of the stream. This job records a request as unmatched immediately and removes it when a matching rate arrives.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewell.functions import times
from ratewell.operators.history import successful_requests
from ratewell.schemas import RATE_TYPE
from ratewell.settings import POLL_INTERVAL
from ratewell.sources.scratch import checkpoint
from ratewell.sources.store import Store, Table
from ratewell.streaming.runner import start_stream

# Matches are final and append-only. Unmatched requests are few, so their weekly partitions are overwritten.
DELIVERIES = Table(
    "deliveries",
    f"request_id bigint, response_id bigint, request_time timestamp_ntz, currency_code string, rate {RATE_TYPE}, "
    "delay_micros bigint",
    "to_date(request_time)",
    sort_by=("request_id",),
)
UNDELIVERED = Table(
    "undelivered",
    "request_id bigint, request_time timestamp_ntz",
    "trunc(to_date(request_time), 'week')",
)
# Join state for later batches: all successful requests (null response_id) and rates with no matching request yet.
JOIN_BUFFER = Table(
    "awaiting",
    f"request_id bigint, timestamp timestamp_ntz, response_id bigint, currency_code string, rate {RATE_TYPE}",
    "to_date(timestamp)",
)


def start_rate_delivery(
    requests: DataFrame,
    responses: DataFrame,
    path: str,
    deadline: timedelta = POLL_INTERVAL,
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain ``deliveries`` and ``undelivered`` by joining successful requests to their rates.

    A rate matches if its timestamp is within ``deadline`` after the request's. Rows with no timestamp are dropped.
    """
    events = (
        successful_requests(requests)
        .withColumnRenamed("request_time", "timestamp")
        .unionByName(
            responses.withColumnRenamed("id", "response_id"), allowMissingColumns=True
        )
        .dropna(subset=["request_id", "timestamp"])
    )
    process_batch = partial(_update_deliveries, deadline=deadline)
    return start_stream(
        events,
        process_batch,
        path,
        "deliveries",
        [DELIVERIES, UNDELIVERED, JOIN_BUFFER],
        interval,
    )


def read_deliveries(store: Store) -> DataFrame:
    """Return successful requests left-joined to their on-time rates."""
    return store.read(DELIVERIES).unionByName(
        store.read(UNDELIVERED), allowMissingColumns=True
    )


def _update_deliveries(store: Store, batch: DataFrame, deadline: timedelta) -> None:
    event_time = F.col("timestamp")
    max_delay = times.interval(deadline)
    candidate_days = F.collect_set(
        F.sequence(F.to_date(event_time - max_delay), F.to_date(event_time + max_delay))
    )
    days, min_id, max_id = batch.agg(
        F.flatten(candidate_days), F.min("request_id"), F.max("request_id")
    ).first()
    buffered = store.read(JOIN_BUFFER, days).filter(
        F.col("request_id").between(min_id, max_id)
    )
    events = buffered.withColumn("new", F.lit(False)).unionByName(
        batch.withColumn("new", F.lit(True))
    )

    is_request = F.col("response_id").isNull()
    requests = events.filter(is_request).selectExpr(
        "request_id", "timestamp AS request_time", "new AS new_parent"
    )
    on_time = F.col("request_time").between(event_time - max_delay, event_time)
    rates = checkpoint(
        events.filter(~is_request)
        .join(requests, "request_id", "left")
        .filter("new OR new_parent")
        .filter(on_time | F.col("request_time").isNull())
    )
    matches = rates.filter(on_time).withColumn(
        "delay_micros", times.micros_between(F.col("request_time"), event_time)
    )
    weeks = set(map(times.week_of, days))
    unmatched_requests = (
        store.read(UNDELIVERED, weeks)
        .unionByName(requests.filter("new_parent").drop("new_parent"))
        .join(matches.select("request_id").distinct(), "request_id", "left_anti")
    )
    unmatched_rates = rates.filter(F.col("request_time").isNull()).select(
        *batch.columns
    )
    with store.in_parallel():
        store.append(DELIVERIES, matches)
        store.replace(UNDELIVERED, unmatched_requests, weeks)
        store.append(JOIN_BUFFER, batch.filter(is_request).unionByName(unmatched_rates))
