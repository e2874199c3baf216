"""Queries that publish reports or exports and read them back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratewell.jobs import publishing
from ratewell.plans import reports
from ratewell.plans.common import AS_OF, STORED_ROWS_CTE
from ratewell.settings import TARGET_CURRENCIES
from ratewell.sources.external import source_at
from ratewell.sources.scratch import create_scratch_folder
from ratewell.sources.tables import read_history


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk export all stored rows to a folder and return them."""
    return publishing.export_tables(
        spark, source_at(spark, data_dir), create_scratch_folder(spark, "export")
    )


SCAN_TABLES_SQL = f"WITH {STORED_ROWS_CTE} FROM stored_rows"


def publish_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the ten standard reports as tables and return their row counts."""
    return publishing.publish_reports(
        spark,
        source_at(spark, data_dir),
        create_scratch_folder(spark, "reports"),
        as_of,
    )


PUBLISH_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in {
        "request_rate_history": reports.REQUEST_RATE_HISTORY_SQL,
        "request_summary": reports.REQUEST_SUMMARY_SQL,
        "latest_rates": reports.LATEST_RATES_SQL,
        "daily_rate_trends": reports.DAILY_RATE_TRENDS_SQL,
        "daily_success_rate": reports.DAILY_SUCCESS_RATE_SQL,
        "rate_comparison": reports.RATE_COMPARISON_SQL,
        "hourly_distribution": reports.HOURLY_DISTRIBUTION_SQL,
        "currency_volatility": reports.CURRENCY_VOLATILITY_SQL,
        "recent_activity": reports.RECENT_ACTIVITY_SQL,
        "currency_coverage": reports.CURRENCY_COVERAGE_SQL,
    }.items()
)


def export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a CSV with one row per successful fetch and one column per target currency."""
    return publishing.export_snapshots(
        *read_history(spark, data_dir), create_scratch_folder(spark, "snapshots")
    )


_TARGET_COLUMNS = ", ".join(
    f"arg_max(rate, responses.id) FILTER (currency_code = '{code}') AS {code.lower()}"
    for code in TARGET_CURRENCIES
)

EXPORT_SNAPSHOTS_SQL = f"""
SELECT requests.id AS request_id, requests.timestamp AS request_time, {_TARGET_COLUMNS}
FROM requests LEFT JOIN responses ON responses.request_id = requests.id
WHERE status = 'success' GROUP BY 1, 2
"""
