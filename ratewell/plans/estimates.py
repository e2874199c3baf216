"""Approximate queries that accept a bounded error to reduce shuffle size."""

from pyspark.sql import DataFrame, SparkSession

from ratewell.operators import estimates
from ratewell.sources.tables import read_history, read_table


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, median and upper rate quantiles per currency and month."""
    return estimates.approx_rate_quantiles(*read_history(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the provider's daily median and tail latency."""
    return estimates.approx_latency_percentiles(read_table(spark, data_dir, "polls"))


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct rate count per currency to show where polling only returns duplicate values."""
    return estimates.approx_distinct_quotes(*read_history(spark, data_dir))


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the error messages that account for at least 1% of all errors."""
    return estimates.approx_frequent_errors(read_table(spark, data_dir, "requests"))


APPROX_FREQUENT_ERRORS_SQL = """
SELECT error_message, count(*) AS estimated_count
FROM requests WHERE status = 'error' AND error_message IS NOT NULL
GROUP BY 1 QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""
