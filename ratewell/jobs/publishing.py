"""Write reports and exports for downstream consumers.

Every output folder is a :class:`Store`: a rerun replaces the previous output atomically, so readers never
see a partial write. ``Store.paths`` returns the plain folders that contain the current files.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.functions.numbers import format_rate
from ratewell.operators import logs, rate_reports, request_reports
from ratewell.operators.history import snapshots, successful_requests
from ratewell.operators.integrity import union_tables
from ratewell.operators.series import rate_validity_periods
from ratewell.settings import TARGET_CURRENCIES
from ratewell.sources.external import Source, load_source
from ratewell.sources.scratch import checkpoint
from ratewell.sources.store import Store, Table

_CSV = {
    "file_format": "csv",
    "options": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


def publish_tables(
    spark: SparkSession, path: str, outputs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the named tables atomically and return them as read back from the store."""
    tables = [Table.like(name, df) for name, df in outputs.items()]
    store = Store(spark, path)
    with store.in_parallel():
        for table in tables:
            store.replace(table, outputs[table.name])
    store.publish()
    return {table.name: store.read(table) for table in tables}


def publish_reports(
    spark: SparkSession, source: Source, output_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Write the ten standard reports from a consistent snapshot of the source; return their row counts."""
    requests, responses = load_source(spark, source, stable=True)
    latest = checkpoint(rate_reports.latest_rates(requests, responses))
    reports = {
        "request_rate_history": request_reports.request_rate_history(
            requests, responses, ordered=False
        ),
        "request_summary": request_reports.request_summary(
            requests, responses, ordered=False
        ),
        "latest_rates": latest,
        "daily_rate_trends": rate_reports.daily_rate_trends(requests, responses),
        "daily_success_rate": request_reports.daily_success_rate(requests),
        "rate_comparison": rate_reports.comparison_from_latest(latest),
        "hourly_distribution": request_reports.hourly_distribution(requests),
        "currency_volatility": rate_reports.currency_volatility(requests, responses),
        "recent_activity": request_reports.recent_activity(requests, as_of),
        "currency_coverage": request_reports.currency_coverage(
            requests, responses, ordered=False
        ),
    }
    published = publish_tables(spark, output_path, reports)
    counts = {
        name: df.select(F.count("*").alias("row_count"))
        for name, df in published.items()
    }
    return union_tables(**counts).withColumnRenamed("table_name", "report")


def export_tables(spark: SparkSession, source: Source, export_path: str) -> DataFrame:
    """Export both tables of any source to Parquet with their declared types; return the exported rows."""
    requests, responses = load_source(spark, source)
    return union_tables(
        **publish_tables(
            spark, export_path, {"requests": requests, "responses": responses}
        )
    )


def export_snapshots(
    requests: DataFrame,
    responses: DataFrame,
    export_path: str,
    targets: Sequence[str] = TARGET_CURRENCIES,
) -> DataFrame:
    """Write CSV with one row per successful request and one column per target currency; return it as read back."""
    rate_columns = [code.lower() for code in targets]
    df = (
        successful_requests(requests)
        .join(snapshots(responses, targets, "rate"), "request_id", "left")
        .select(
            "request_id",
            "request_time",
            *[F.col("rate")[i].alias(name) for i, name in enumerate(rate_columns)]
        )
    )
    # Format the rates as strings, because Spark's CSV writer would print a small decimal as 1E-8.
    formatted = df.withColumns(
        {name: format_rate(F.col(name)) for name in rate_columns}
    )
    store = Store(requests.sparkSession, export_path)
    store.replace(Table.like("snapshots", formatted, **_CSV), formatted)
    store.publish()
    return store.read(Table.like("snapshots", df, **_CSV))


def publish_validity_periods(
    requests: DataFrame, responses: DataFrame, output_path: str
) -> DataFrame:
    """Write each rate's validity periods to a table; return it as read back."""
    outputs = {"validity_periods": rate_validity_periods(requests, responses)}
    return publish_tables(requests.sparkSession, output_path, outputs)[
        "validity_periods"
    ]


def publish_service_log(log_lines: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Parse raw log lines and publish ``records``, ``error_records`` and the quarantine table ``headless_lines``."""
    assigned_lines = checkpoint(logs.assign_lines_to_records(log_lines))
    records = checkpoint(logs.assemble_log_records(assigned_lines))
    outputs = {
        "records": records,
        "error_records": records.filter(F.col("level").isin(*logs.ERROR_LEVELS)),
        "headless_lines": logs.headless_lines(assigned_lines),
    }
    return publish_tables(log_lines.sparkSession, output_path, outputs)
