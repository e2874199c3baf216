"""Monitor the audit stream for high error rates and bursts of the same error class."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewell.functions import times
from ratewell.functions.numbers import percent_of
from ratewell.operators.history import is_error, completed_requests
from ratewell.operators.reliability import error_class
from ratewell.session import session_options
from ratewell.settings import POLL_INTERVAL
from ratewell.sources.scratch import checkpoint
from ratewell.sources.store import Store, Table
from ratewell.streaming.runner import start_stream

ERROR_RATES = Table(
    "error_rates",
    "window_start timestamp_ntz, settled_count bigint, error_count bigint, error_percent decimal(5,2), "
    "alert boolean",
    "trunc(to_date(window_start), 'month')",
)
ERROR_BURSTS = Table(
    "error_bursts",
    "error_class string, started_at timestamp_ntz, ended_at timestamp_ntz, error_count bigint",
    "trunc(to_date(ended_at), 'month')",
)
# Window state is small at any data volume, and each state store partition writes files in every batch.
_STATE_PARTITIONS = 8


def start_error_rate_alerts(
    requests: DataFrame,
    path: str,
    min_errors: int = 3,
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain ``error_rates`` with the error percentage of each one-hour sliding window.

    A window alerts when at least ``min_errors`` and at least half of its completed requests failed. Spark's
    state holds two counters per 15-minute slide, regardless of input volume.
    """
    error_count = F.col("error_count")
    completed_count = F.col("settled_count")
    error_rates = (
        completed_requests(requests)
        .groupBy(F.window("timestamp", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("settled_count"),
            F.count_if("failed").alias("error_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            completed_count,
            error_count,
            percent_of(error_count, completed_count).alias("error_percent"),
            ((error_count >= min_errors) & (2 * error_count >= completed_count)).alias(
                "alert"
            ),
        )
    )

    def process_batch(store: Store, updated_windows: DataFrame) -> None:
        store.upsert(ERROR_RATES, checkpoint(updated_windows), ["window_start"])

    with session_options(
        requests.sparkSession, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        return start_stream(
            error_rates,
            process_batch,
            path,
            "error_rates",
            [ERROR_RATES],
            interval,
            output_mode="update",
        )


def start_error_bursts(
    requests: DataFrame,
    path: str,
    quiet: timedelta = timedelta(minutes=15),
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain ``error_bursts`` by sessionizing errors per class with a maximum gap of ``quiet``.

    Open bursts are also stored, and a late error can merge two existing bursts. Errors are pre-aggregated into
    time buckets of length ``quiet``, since a class's errors in one bucket always share a burst. This bounds the
    row count by the time range, even for the most frequent class.
    """

    def process_batch(store: Store, errors: DataFrame) -> None:
        buckets = checkpoint(
            errors.groupBy(
                "error_class",
                times.slot_number(F.col("timestamp"), quiet).alias("slot"),
            )
            .agg(
                F.min("timestamp").alias("started_at"),
                F.max("timestamp").alias("ended_at"),
                F.count("*").alias("error_count"),
            )
            .drop("slot")
        )
        earliest_start = buckets.agg(F.min("started_at")).first()[0]
        if earliest_start is not None:
            first_month = (earliest_start - quiet).date().replace(day=1)
            months = [
                month for month in store.periods(ERROR_BURSTS) if month >= first_month
            ]
            store.replace(
                ERROR_BURSTS,
                _merge_bursts(
                    store.read(ERROR_BURSTS, months).unionByName(buckets), quiet
                ),
                months,
            )

    errors = requests.filter(is_error() & F.col("timestamp").isNotNull()).select(
        error_class(), "timestamp"
    )
    return start_stream(
        errors, process_batch, path, "error_bursts", [ERROR_BURSTS], interval
    )


def _merge_bursts(bursts: DataFrame, quiet: timedelta) -> DataFrame:
    """Merge bursts of the same error class that overlap or are at most ``quiet`` apart."""
    class_window = Window.partitionBy("error_class").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        class_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "opens", F.col("started_at") - max_previous_end > times.interval(quiet)
        )
        .withColumn("burst", F.count_if("opens").over(class_window))
        .groupBy("error_class", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("error_count").alias("error_count"),
        )
    )
