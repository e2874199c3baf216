"""Queries that validate stored and staged rows against the store's constraints and data quality rules."""

from pyspark.sql import DataFrame, SparkSession

from ratewell.operators import integrity
from ratewell.plans.common import storable_sql
from ratewell.sources.tables import read_history, read_staged, read_table


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged rows against the column constraints and return each row's rejection reason, if any."""
    return integrity.validate_rows(*read_staged(spark, data_dir))


VALIDATE_ROWS_SQL = f"""
WITH rates AS (
    SELECT *, CASE WHEN currency_code IS NULL THEN 'null_currency_code'
                   WHEN length(currency_code) > 3 THEN 'long_currency_code'
                   WHEN rate IS NULL THEN 'null_rate'
                   WHEN {storable_sql("rate")} IS NULL THEN 'rate_out_of_range' END AS flaw
    FROM staged_rates
)
SELECT 'staged_requests' AS table_name, row_id,
       CASE WHEN request_type IS NULL THEN 'null_request_type'
            WHEN length(request_type) > 50 THEN 'long_request_type'
            WHEN status IS NULL THEN 'null_status'
            WHEN length(status) > 20 THEN 'long_status' END AS reject_reason
FROM staged_requests
UNION ALL
SELECT 'staged_rates', row_id, coalesce(flaw, CASE
    WHEN request_id IN (SELECT request_id FROM rates WHERE flaw IS NOT NULL) THEN 'batch_rejected' END)
FROM rates
"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the primary and foreign key violations that loading the staged rows without validation would cause."""
    return integrity.key_violations(
        *read_history(spark, data_dir), *read_staged(spark, data_dir)
    )


KEY_VIOLATIONS_SQL = """
WITH pooled AS (
    SELECT 'requests' AS table_name, id, NULL AS request_id FROM requests
    UNION ALL SELECT 'requests', id, NULL FROM staged_requests
    UNION ALL SELECT 'responses', id, request_id FROM responses
    UNION ALL SELECT 'responses', id, request_id FROM staged_rates
)
SELECT table_name, if(id IS NULL, 'null_id', 'duplicate_id') AS violation, id AS key_value,
       count(*) AS row_count
FROM pooled GROUP BY table_name, id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'responses', 'orphan', request_id, count(*) FROM pooled child
WHERE request_id IS NOT NULL
  AND NOT EXISTS (FROM pooled WHERE table_name = 'requests' AND id = child.request_id)
GROUP BY request_id
"""


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that satisfy the constraints but violate the service's data quality rules."""
    return integrity.audit_store(
        *read_history(spark, data_dir), read_table(spark, data_dir, "currencies")
    )


STORE_AUDIT_SQL = """
FROM (
    SELECT 'requests' AS table_name, id, unnest([
        if(status NOT IN ('pending', 'success', 'error'), 'unknown_status', NULL),
        if(timestamp IS NULL, 'no_timestamp', NULL),
        if(status = 'success' AND NOT EXISTS (FROM responses WHERE request_id = requests.id),
           'success_without_rates', NULL),
        if(status = 'error' AND coalesce(error_message, '') = '', 'error_without_message', NULL)
    ]) AS finding
    FROM requests
    UNION ALL
    SELECT 'responses', own.id, unnest([
        if(parent.id IS NULL, 'no_request', NULL),
        if(status <> 'success', 'request_not_success', NULL),
        if(request_id IS NOT NULL AND copy > 1, 'repeated_code', NULL),
        if(rate <= 0, 'non_positive_rate', NULL),
        if(currency_code NOT IN (SELECT currency_code FROM currencies), 'unknown_code', NULL),
        if(own.timestamp IS NULL, 'no_timestamp', NULL),
        if(own.timestamp > parent.timestamp + INTERVAL 5 MINUTE, 'late_rate', NULL)
    ])
    FROM (SELECT *, row_number() OVER (PARTITION BY request_id, currency_code ORDER BY id) AS copy
          FROM responses) own
    LEFT JOIN requests parent ON parent.id = request_id
) WHERE finding IS NOT NULL
"""
