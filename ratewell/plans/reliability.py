"""Queries that measure the reliability of rate collection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratewell.operators import reliability
from ratewell.plans.common import (
    AS_OF,
    AS_OF_SQL,
    ERROR_CLASS_SQL,
    GOOD_RATES_CTE,
    TARGETS_CTE,
    percent_sql,
)
from ratewell.sources.tables import read_history, read_table


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by day and error class."""
    return reliability.error_breakdown(read_table(spark, data_dir, "requests"))


ERROR_BREAKDOWN_SQL = f"""
WITH classes AS (
    SELECT timestamp::DATE AS date, {ERROR_CLASS_SQL} AS error_class, count(*) AS error_count,
           count(DISTINCT error_message) AS distinct_messages, min(timestamp) AS first_at,
           max(timestamp) AS last_at
    FROM requests WHERE status = 'error' GROUP BY 1, 2
)
SELECT date, error_class, error_count, distinct_messages,
       {percent_sql("error_count", "sum(error_count) OVER (PARTITION BY date)")} AS share_percent,
       first_at, last_at
FROM classes
"""


def cycle_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending audit row with its outcome and duration, if its cycle finished."""
    return reliability.cycle_outcomes(read_table(spark, data_dir, "requests"))


CYCLE_OUTCOMES_SQL = """
SELECT began.id AS pending_id, began.timestamp AS started_at, ended.id AS outcome_id,
       coalesce(ended.status, 'unresolved') AS outcome,
       epoch_us(ended.timestamp) - epoch_us(began.timestamp) AS duration_micros
FROM (SELECT *, lead(id) OVER (ORDER BY id) AS next_id FROM requests) began
LEFT JOIN requests ended ON ended.id = next_id AND ended.status IN ('success', 'error')
    AND ended.timestamp BETWEEN began.timestamp AND began.timestamp + INTERVAL 300 SECOND
WHERE began.status = 'pending'
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed requests and when collection recovered."""
    return reliability.failure_streaks(read_table(spark, data_dir, "requests"))


FAILURE_STREAKS_SQL = """
WITH outcomes AS (
    SELECT *, count(*) FILTER (status = 'success') OVER in_order AS streak,
           lead(timestamp) OVER in_order AS next_time
    FROM requests WHERE timestamp IS NOT NULL AND status IN ('success', 'error')
    WINDOW in_order AS (ORDER BY timestamp, id)
)
SELECT first(id ORDER BY timestamp, id) AS first_request_id, min(timestamp) AS started_at,
       max(timestamp) AS last_error_at, count(*) AS error_count,
       last(next_time ORDER BY timestamp, id) AS recovered_at
FROM outcomes WHERE status = 'error' GROUP BY streak HAVING count(*) >= 2
"""


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than two poll intervals in each currency's rate history."""
    return reliability.collection_gaps(*read_history(spark, data_dir))


COLLECTION_GAPS_SQL = f"""
WITH {GOOD_RATES_CTE},
pauses AS (
    SELECT currency_code, lag(timestamp) OVER (PARTITION BY currency_code ORDER BY timestamp) AS gap_start,
           timestamp AS gap_end
    FROM good_rates WHERE timestamp IS NOT NULL
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 300000000 - 1 AS missed_polls
FROM pauses WHERE gap_end > gap_start + INTERVAL 10 MINUTE
"""


def daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily uptime (five-minute buckets with a success) and the success rate excluding pending rows."""
    return reliability.daily_uptime(read_table(spark, data_dir, "requests"))


DAILY_UPTIME_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(timestamp)::DATE, max(timestamp)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM requests
),
counted AS (
    SELECT date, count(DISTINCT slot) AS active, count(DISTINCT slot) FILTER (status = 'success') AS up,
           count(*) FILTER (status = 'success') AS succeeded,
           count(*) FILTER (status IN ('success', 'error')) AS settled
    FROM calendar
    LEFT JOIN (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot FROM requests) ON slot::DATE = date
    GROUP BY date
)
SELECT date, up::INTEGER AS up_slots, (active - up)::INTEGER AS failing_slots,
       (288 - active)::INTEGER AS silent_slots, {percent_sql("up", "288")} AS uptime_percent,
       {percent_sql("succeeded", "settled")} AS settled_success_percent
FROM counted
"""


def rate_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the age of each currency's latest rate, flagging stale and never-collected currencies."""
    currencies = read_table(spark, data_dir, "currencies")
    return reliability.rate_freshness(*read_history(spark, data_dir), currencies, as_of)


RATE_FRESHNESS_SQL = f"""
WITH {GOOD_RATES_CTE},
seen AS (
    SELECT currency_code, max(timestamp) AS last_seen FROM good_rates WHERE timestamp <= {AS_OF_SQL} GROUP BY 1
)
SELECT currency_code, last_seen, (epoch_us({AS_OF_SQL}) - epoch_us(last_seen)) // 1000000 AS age_seconds,
       CASE WHEN age_seconds <= 600 THEN 'fresh' WHEN age_seconds > 600 THEN 'stale' ELSE 'never' END AS state
FROM seen FULL JOIN currencies USING (currency_code) WHERE currency_code <> 'USD'
"""


def target_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentage of successful requests that stored a rate for each target currency."""
    return reliability.target_completeness(*read_history(spark, data_dir))


TARGET_COMPLETENESS_SQL = f"""
WITH {TARGETS_CTE}
SELECT timestamp::DATE AS date, targets.currency_code, count(*) AS successful_requests,
       count(request_id) AS requests_with_rate,
       {percent_sql("count(request_id)", "count(*)")} AS completeness_percent
FROM requests JOIN targets ON status = 'success'
LEFT JOIN (SELECT DISTINCT request_id, currency_code FROM responses) held
    ON request_id = id AND held.currency_code = targets.currency_code
GROUP BY 1, 2
"""
