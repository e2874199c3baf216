"""The standard reports on rates and requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratewell.operators import rate_reports, request_reports
from ratewell.plans.common import (
    AS_OF,
    AS_OF_SQL,
    GOOD_RATES_CTE,
    NEWEST_FIRST_SQL,
    mean_rate_sql,
    percent_change_sql,
    percent_sql,
    units_sql,
)
from ratewell.sources.tables import read_history, read_table

_RANKED_CTE = f"""{GOOD_RATES_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY currency_code ORDER BY {NEWEST_FIRST_SQL}) AS recency
    FROM good_rates
)"""

_LISTINGS_CTE = """listings AS (
    SELECT request_id AS id, count(*) AS size, list_sort(list(currency_code)) AS codes,
           array_to_string(list(concat(currency_code, ': ', rate) ORDER BY responses.id), ', ') AS labels
    FROM responses GROUP BY request_id
)"""

_SUCCESS_COUNT_SQL = "count(*) FILTER (status = 'success')"
_ERROR_COUNT_SQL = "count(*) FILTER (status = 'error')"


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successfully collected rate for each currency."""
    return rate_reports.latest_rates(*read_history(spark, data_dir))


LATEST_RATES_SQL = f"""
WITH {_RANKED_CTE}
SELECT currency_code, rate, timestamp, 'success' AS status FROM ranked WHERE recency = 1
"""


def rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy comparison report, which compares each latest rate with itself."""
    return rate_reports.rate_comparison(*read_history(spark, data_dir))


RATE_COMPARISON_SQL = f"""
WITH {_RANKED_CTE}
SELECT currency_code, rate AS current_rate, rate AS previous_rate,
       if(rate = 0, NULL, 0)::DECIMAL(24,4) AS percentage_change
FROM ranked WHERE recency = 1 AND currency_code > (SELECT min(currency_code) FROM ranked)
"""


def rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each currency's latest rate with its previous rate."""
    return rate_reports.rate_change(*read_history(spark, data_dir))


RATE_CHANGE_SQL = f"""
WITH {_RANKED_CTE}
SELECT currency_code, newer.rate AS current_rate, older.rate AS previous_rate,
       {percent_change_sql("newer.rate", "older.rate")} AS percentage_change
FROM ranked newer JOIN ranked older USING (currency_code)
WHERE newer.recency = 1 AND older.recency = 2
"""


def daily_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum rate per currency and day."""
    return rate_reports.daily_rate_trends(*read_history(spark, data_dir))


DAILY_RATE_TRENDS_SQL = f"""
WITH {GOOD_RATES_CTE}
SELECT currency_code, timestamp::DATE AS date, {mean_rate_sql(20, 12)} AS avg_rate,
       min(rate) AS min_rate, max(rate) AS max_rate, count(*) AS sample_count
FROM good_rates GROUP BY 1, 2
"""


def currency_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank currencies by the standard deviation of their rates."""
    return rate_reports.currency_volatility(*read_history(spark, data_dir))


# Find the stddev's nearest rounding midpoint in floating point, then use exact integer arithmetic to round up or down.
CURRENCY_VOLATILITY_SQL = f"""
WITH {GOOD_RATES_CTE},
centred AS (
    SELECT *, {units_sql("rate")} - avg({units_sql("rate")}) OVER (PARTITION BY currency_code)::HUGEINT AS away
    FROM good_rates
),
totals AS (
    SELECT currency_code, count(*) AS n, {mean_rate_sql(15, 6)} AS average_rate,
           sum(away * away) - (sum(away) * sum(away) + n - 1) // n AS squares,
           floor(stddev_samp(away) / 100)::HUGEINT * 100 + 50 AS tie,
           min(rate)::DECIMAL(15,6) AS min_rate, max(rate)::DECIMAL(15,6) AS max_rate
    FROM centred GROUP BY 1
)
SELECT currency_code, n AS data_points, average_rate,
       ((tie // 100 + (squares >= tie * tie * (n - 1))::INT)::DECIMAL(15,0) * 0.000001)::DECIMAL(15,6)
       AS rate_volatility, min_rate, max_rate
FROM totals
"""


def request_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join requests to their rates."""
    return request_reports.request_rate_history(*read_history(spark, data_dir))


REQUEST_RATE_HISTORY_SQL = """
SELECT requests.id AS request_id, requests.timestamp AS request_time, request_type, status,
       currency_code, rate, responses.timestamp AS rate_timestamp
FROM requests LEFT JOIN responses ON responses.request_id = requests.id
"""


def request_rate_history_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join requests to their rates, omitting the request type and rate timestamp."""
    return request_reports.request_rate_history_brief(*read_history(spark, data_dir))


REQUEST_RATE_HISTORY_BRIEF_SQL = f"""
SELECT * EXCLUDE (request_type, rate_timestamp) FROM ({REQUEST_RATE_HISTORY_SQL})
"""


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its rate count and a formatted list of its rates."""
    return request_reports.request_summary(*read_history(spark, data_dir))


REQUEST_SUMMARY_SQL = f"""
WITH {_LISTINGS_CTE}
SELECT id AS request_id, timestamp AS request_time, status,
       coalesce(size, 0) AS currency_count, labels AS currency_rates
FROM requests LEFT JOIN listings USING (id)
"""


def request_summary_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's rate count and rate list, in no guaranteed order."""
    return request_reports.request_summary_brief(*read_history(spark, data_dir))


REQUEST_SUMMARY_BRIEF_SQL = f"""
SELECT request_id AS id, currency_count, currency_rates AS rates FROM ({REQUEST_SUMMARY_SQL})
"""


def currency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currencies collected by each request."""
    return request_reports.currency_coverage(*read_history(spark, data_dir))


CURRENCY_COVERAGE_SQL = f"""
WITH {_LISTINGS_CTE}
SELECT id AS request_id, timestamp, coalesce(size, 0) AS currencies_collected,
       coalesce(codes, [NULL]) AS currency_list
FROM requests LEFT JOIN listings USING (id)
"""


def recent_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 audit rows with their error messages and rates."""
    return request_reports.recent_request_history(*read_history(spark, data_dir))


RECENT_REQUEST_HISTORY_SQL = f"""
WITH {_LISTINGS_CTE}
SELECT id AS request_id, timestamp AS request_time, request_type, status, error_message,
       coalesce(size, 0) AS currency_count, labels AS currency_rates
FROM (FROM requests ORDER BY {NEWEST_FIRST_SQL} LIMIT 100) LEFT JOIN listings USING (id)
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and errors in the latest 100 audit rows."""
    return request_reports.status_counts(read_table(spark, data_dir, "requests"))


STATUS_COUNTS_SQL = f"""
SELECT {_SUCCESS_COUNT_SQL} AS success_count, {_ERROR_COUNT_SQL} AS error_count
FROM (FROM requests ORDER BY {NEWEST_FIRST_SQL} LIMIT 100) HAVING count(*) > 0
"""


def daily_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request, success and error counts and the success rate per day."""
    return request_reports.daily_success_rate(read_table(spark, data_dir, "requests"))


DAILY_SUCCESS_RATE_SQL = f"""
SELECT timestamp::DATE AS date, count(*) AS total_requests, {_SUCCESS_COUNT_SQL} AS successful_requests,
       {_ERROR_COUNT_SQL} AS failed_requests, {percent_sql(_SUCCESS_COUNT_SQL, "count(*)")} AS success_rate_percent
FROM requests GROUP BY 1
"""


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, successes and errors by hour of day."""
    return request_reports.hourly_distribution(read_table(spark, data_dir, "requests"))


HOURLY_DISTRIBUTION_SQL = f"""
SELECT hour(timestamp)::INTEGER AS hour_of_day, count(*) AS request_count,
       {_SUCCESS_COUNT_SQL} AS successful_count, {_ERROR_COUNT_SQL} AS error_count
FROM requests GROUP BY 1
"""


def recent_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize request outcomes over the last 24 hours and the last 7 days."""
    start_date = (as_of - max(request_reports.ACTIVITY_PERIODS.values())).date()
    return request_reports.recent_activity(
        read_table(spark, data_dir, "requests", start_date), as_of
    )


RECENT_ACTIVITY_SQL = f"""
SELECT period, count(id) AS total_requests, {_SUCCESS_COUNT_SQL} AS successful, {_ERROR_COUNT_SQL} AS failed,
       {percent_sql(_SUCCESS_COUNT_SQL, "count(id)")} AS success_rate
FROM (VALUES ('Last 24 hours', 1), ('Last 7 days', 7)) periods(period, span)
LEFT JOIN requests ON timestamp >= {AS_OF_SQL} - to_days(span)
GROUP BY period
"""
