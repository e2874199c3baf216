"""Queries that replay entire input tables through a streaming job and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratewell.jobs.ingest import read_ingested_rows
from ratewell.jobs.loading import load_history
from ratewell.plans.common import ERROR_CLASS_SQL, percent_sql
from ratewell.plans.polls import DECODED_CTE
from ratewell.plans.reports import DAILY_RATE_TRENDS_SQL, STATUS_COUNTS_SQL
from ratewell.plans.series import RATE_CHANGE_HISTORY_SQL
from ratewell.sources.scratch import create_scratch_folder
from ratewell.sources.store import Store
from ratewell.sources.tables import read_history, read_table
from ratewell.streaming import collection, delivery, errors, rates, service
from ratewell.streaming.replay import replay_as_stream


def _read_as_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table),
        f"{create_scratch_folder(spark, 'landing')}/{table}",
    )


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery], *inputs: DataFrame
) -> Store:
    spark = inputs[0].sparkSession
    path = create_scratch_folder(spark, "stream")
    start_query(*inputs, path, interval=None).awaitTermination()
    return Store(spark, path)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured polls into an empty store and return the ingested requests and rates."""
    return read_ingested_rows(
        _run_stream_to_completion(
            collection.start_ingest, _read_as_stream(spark, data_dir, "polls")
        )
    )


def stream_service_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured polls into a store preloaded with the history and return the service statistics."""
    path = load_history(
        spark, create_scratch_folder(spark, "store"), *read_history(spark, data_dir)
    ).path
    service.start_service(
        _read_as_stream(spark, data_dir, "polls"), path, interval=None
    ).awaitTermination()
    return service.read_statistics(Store(spark, path))


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each target currency, updated incrementally as captures arrive."""
    store = _run_stream_to_completion(
        collection.start_latest_rates, _read_as_stream(spark, data_dir, "polls")
    )
    return store.read(collection.LATEST_RATES)


STREAM_LATEST_RATES_SQL = f"""
WITH {DECODED_CTE}
SELECT currency_code, rate, timestamp, poll_id FROM rounded WHERE NOT batch_refused
QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY timestamp DESC, poll_id DESC) = 1
"""


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success and error counts for the latest 100 audit rows, updated incrementally as rows arrive."""
    store = _run_stream_to_completion(
        collection.start_status_counts, _read_as_stream(spark, data_dir, "requests")
    )
    return store.read(collection.STATUS_COUNTS)


STREAM_STATUS_COUNTS_SQL = STATUS_COUNTS_SQL


def stream_daily_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily trend table, updated incrementally as rates arrive."""
    inputs = read_table(spark, data_dir, "requests"), _read_as_stream(
        spark, data_dir, "responses"
    )
    return rates.read_daily_trends(
        _run_stream_to_completion(rates.start_daily_trends, *inputs)
    )


STREAM_DAILY_RATE_TRENDS_SQL = DAILY_RATE_TRENDS_SQL


def stream_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that change by more than one percent, corrected for late-arriving rates."""
    inputs = read_table(spark, data_dir, "requests"), _read_as_stream(
        spark, data_dir, "responses"
    )
    return rates.read_jumps(_run_stream_to_completion(rates.start_rate_jumps, *inputs))


STREAM_RATE_JUMPS_SQL = f"""
SELECT * EXCLUDE (elapsed_micros) FROM ({RATE_CHANGE_HISTORY_SQL})
WHERE abs(rate - previous_rate)::DECIMAL(24,8) * 100 > previous_rate
"""


def stream_rate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each successful request to its rates written within one poll interval, using a stream-stream join."""
    inputs = (
        _read_as_stream(spark, data_dir, table) for table in ("requests", "responses")
    )
    return delivery.read_deliveries(
        _run_stream_to_completion(delivery.start_rate_delivery, *inputs)
    )


STREAM_RATE_DELIVERY_SQL = """
SELECT parent.id AS request_id, child.id AS response_id, parent.timestamp AS request_time, currency_code, rate,
       epoch_us(child.timestamp) - epoch_us(parent.timestamp) AS delay_micros
FROM requests parent LEFT JOIN responses child ON child.request_id = parent.id
    AND child.timestamp BETWEEN parent.timestamp AND parent.timestamp + INTERVAL 5 MINUTE
WHERE status = 'success' AND parent.timestamp IS NOT NULL
"""


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request error rate and an alert flag for each one-hour sliding window."""
    store = _run_stream_to_completion(
        errors.start_error_rate_alerts, _read_as_stream(spark, data_dir, "requests")
    )
    return store.read(errors.ERROR_RATES)


STREAM_ERROR_RATE_ALERTS_SQL = f"""
WITH windows AS (
    SELECT window_start, count(*) AS settled_count, count(*) FILTER (status = 'error') AS error_count
    FROM (SELECT status, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45]))
                         AS window_start
          FROM requests WHERE timestamp IS NOT NULL AND status IN ('success', 'error'))
    GROUP BY 1
)
SELECT *, {percent_sql("error_count", "settled_count")} AS error_percent,
       error_count >= 3 AND 2 * error_count >= settled_count AS alert
FROM windows
"""


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors of the same class into session windows with a 15-minute inactivity gap."""
    store = _run_stream_to_completion(
        errors.start_error_bursts, _read_as_stream(spark, data_dir, "requests")
    )
    return store.read(errors.ERROR_BURSTS)


STREAM_ERROR_BURSTS_SQL = f"""
WITH errors AS (
    SELECT {ERROR_CLASS_SQL} AS error_class, timestamp,
           timestamp > lag(timestamp) OVER (PARTITION BY error_class ORDER BY timestamp) + INTERVAL 15 MINUTE
           AS opens
    FROM requests WHERE status = 'error' AND timestamp IS NOT NULL
)
SELECT error_class, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS error_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY error_class ORDER BY timestamp) AS burst FROM errors)
GROUP BY error_class, burst
"""
