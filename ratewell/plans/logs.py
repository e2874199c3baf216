"""Queries on the collectors' log files."""

from pyspark.sql import DataFrame, SparkSession

from ratewell.jobs.publishing import publish_service_log
from ratewell.models import templates
from ratewell.operators import logs
from ratewell.plans.common import percent_sql
from ratewell.sources.scratch import create_scratch_folder
from ratewell.sources.tables import read_table

_PARSED_LINES_CTE = r"""lines AS (
    SELECT file_id, line_no, line, try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S') AS logged_at,
           part.logger, part.level, part.text
    FROM (
        SELECT DISTINCT *, regexp_extract(
            line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) - ([^ ]+) - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - (.*)',
            ['stamp', 'logger', 'level', 'text']) AS part
        FROM log_lines
    )
)"""


def parse_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into structured records, reassembling multiline messages."""
    return publish_service_log(
        read_table(spark, data_dir, "log_lines"), create_scratch_folder(spark, "log")
    )["records"]


PARSE_SERVICE_LOG_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT header.file_id, header.line_no, header.logged_at, header.logger, header.level,
       string_agg(if(own.line_no = header.line_no, own.text, own.line), chr(10) ORDER BY own.line_no) AS message,
       count(*) AS line_count
FROM lines own
ASOF JOIN (FROM lines WHERE logged_at IS NOT NULL) header
    ON own.file_id = header.file_id AND own.line_no >= header.line_no
GROUP BY ALL
"""


def probe_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find health check outages, which write no audit rows, and count other collectors' successes during each."""
    return logs.probe_outages(
        read_table(spark, data_dir, "log_lines"),
        read_table(spark, data_dir, "requests"),
    )


PROBE_OUTAGES_SQL = f"""
WITH {_PARSED_LINES_CTE},
probes AS (
    SELECT *, text ^@ 'API health check failed' AS failed, lead(logged_at) OVER in_file AS next_time,
           count(*) FILTER (text ^@ 'API health check passed') OVER in_file AS outage
    FROM lines WHERE logged_at IS NOT NULL AND regexp_matches(text, '^API health check (passed|failed)')
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
),
outages AS (
    SELECT file_id, min(line_no) AS first_line_no, arg_min(logged_at, line_no) AS started_at,
           arg_max(logged_at, line_no) AS last_failed_at, count(*) AS failed_probes,
           last(next_time ORDER BY line_no) AS recovered_at
    FROM probes WHERE failed GROUP BY file_id, outage
)
SELECT outages.*, count(id) AS stored_successes
FROM outages LEFT JOIN (FROM requests WHERE status = 'success')
    ON timestamp >= started_at AND timestamp < last_failed_at + INTERVAL 5 MINUTE
GROUP BY ALL
"""


def collector_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error count, failed probe count and observed provider uptime for each collector run."""
    return logs.collector_reliability(read_table(spark, data_dir, "log_lines"))


COLLECTOR_RELIABILITY_SQL = f"""
WITH {_PARSED_LINES_CTE},
records AS (FROM lines WHERE logged_at IS NOT NULL),
probes AS (
    SELECT file_id, line_no, text ^@ 'API health check failed' AS failed,
           greatest(date_diff('second', logged_at, lead(logged_at) OVER in_file), 0) AS held,
           count(*) FILTER (text ^@ 'API health check passed') OVER in_file AS outage
    FROM records WHERE regexp_matches(text, '^API health check (passed|failed)')
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
),
totals AS (
    SELECT file_id, count(*) AS record_count, count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS error_records,
           count(failed) AS probe_count, count(*) FILTER (failed) AS failed_probes,
           coalesce(max(run), 0) AS longest_failed_run,
           coalesce(sum(held) FILTER (NOT failed), 0)::BIGINT AS up_seconds,
           coalesce(sum(held) FILTER (failed), 0)::BIGINT AS down_seconds
    FROM records LEFT JOIN (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY file_id, outage) AS run FROM probes)
        USING (file_id, line_no)
    GROUP BY file_id
)
SELECT *, {percent_sql("up_seconds", "up_seconds + down_seconds")} AS uptime_percent FROM totals
"""


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message templates from the log records, listing new and rare templates first."""
    records = logs.assemble_log_records(
        logs.assign_lines_to_records(read_table(spark, data_dir, "log_lines"))
    )
    return templates.log_message_templates(records)
