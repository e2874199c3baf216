"""Queries that load the history into a store, modify it, and read it back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratewell.functions.times import DAY
from ratewell.jobs import derived, loading, lookups, maintenance
from ratewell.operators.history import good_rates
from ratewell.operators.integrity import flag_matches
from ratewell.plans.common import (
    AS_OF,
    AS_OF_SQL,
    GOOD_RATES_CTE,
    NEWEST_FIRST_SQL,
    STORED_ROWS_CTE,
    mean_rate_sql,
    storable_sql,
)
from ratewell.sources.rate_store import REQUESTS, RESPONSES
from ratewell.sources.scratch import create_scratch_folder
from ratewell.sources.store import Store
from ratewell.sources.tables import read_history, read_staged, read_table

APPENDS_CTE = f"""all_requests AS (
    SELECT *, false AS appended FROM requests
    UNION ALL
    SELECT * EXCLUDE (row_id), true FROM staged_requests
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM requests)
      AND length(request_type) <= 50 AND length(status) <= 20
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1
),
checked AS (
    SELECT *, coalesce(
        count(id) OVER (PARTITION BY id) = 1 AND id NOT IN (SELECT id FROM responses)
        AND length(currency_code) <= 3 AND {storable_sql("rate")} IS NOT NULL
        AND (request_id IS NULL OR request_id IN (SELECT id FROM all_requests)), false) AS sound
    FROM staged_rates
),
all_rates AS (
    SELECT *, false AS appended FROM responses
    UNION ALL
    SELECT id, request_id, currency_code, {storable_sql("rate")}, timestamp, true FROM checked
    QUALIFY sound AND (request_id IS NULL OR bool_and(sound) OVER (PARTITION BY request_id))
),
all_good_rates AS (FROM all_rates WHERE request_id IN (SELECT id FROM all_requests WHERE status = 'success')),
{GOOD_RATES_CTE},
merged_rates AS (SELECT *, false AS appended FROM good_rates UNION ALL FROM all_good_rates WHERE appended)"""


def _create_populated_store(spark: SparkSession, data_dir: str) -> str:
    return loading.load_history(
        spark, create_scratch_folder(spark, "store"), *read_history(spark, data_dir)
    ).path


def _new_good_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_rates(
        *loading.preview_appends(
            *read_history(spark, data_dir), *read_staged(spark, data_dir)
        )
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the store, load the history, rerun table creation, and return daily statistics per table."""
    path = loading.create_tables(spark, create_scratch_folder(spark, "store")).path
    loading.load_history(spark, path, *read_history(spark, data_dir))
    return loading.daily_reconciliation_stats(loading.create_tables(spark, path))


CREATE_TABLES_SQL = f"""
WITH {STORED_ROWS_CTE}
SELECT table_name, timestamp::DATE AS date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(rate) AS rate_sum
FROM stored_rows GROUP BY 1, 2
"""


def append_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid staged requests and return the resulting audit log."""
    path = create_scratch_folder(spark, "store")
    loading.load_history(spark, path, requests=read_table(spark, data_dir, "requests"))
    accepted = loading.append_requests(
        read_table(spark, data_dir, "staged_requests"), path
    )
    return flag_matches(
        Store(spark, path).read(REQUESTS), accepted.select("id"), "appended"
    )


APPEND_REQUESTS_SQL = f"WITH {APPENDS_CTE} FROM all_requests"


def append_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid staged requests, then the valid staged rates, and return the resulting rate table."""
    path = _create_populated_store(spark, data_dir)
    staged_requests, staged_rates = read_staged(spark, data_dir)
    loading.append_requests(staged_requests, path)
    accepted = loading.append_rates(staged_rates, path)
    return flag_matches(
        Store(spark, path).read(RESPONSES), accepted.select("id"), "appended"
    )


APPEND_RATES_SQL = f"WITH {APPENDS_CTE} FROM all_rates"


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the listed requests and their rates, and return the remaining rows."""
    request_ids = read_table(spark, data_dir, "request_deletes")
    return loading.stored_rows(
        maintenance.cascade_delete(
            request_ids, _create_populated_store(spark, data_dir)
        )
    )


CASCADE_DELETE_SQL = f"""
WITH {STORED_ROWS_CTE},
deleted AS (SELECT id AS gone FROM requests WHERE id IN (SELECT request_id FROM request_deletes))
FROM stored_rows WHERE NOT EXISTS (FROM deleted WHERE gone = if(table_name = 'requests', id, request_id))
"""


def lookup_time_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stored rows from the 24 hours before ``as_of``, reading only the matching day partitions."""
    return lookups.read_time_range(
        Store(spark, _create_populated_store(spark, data_dir)), as_of - DAY, as_of
    )


LOOKUP_TIME_RANGE_SQL = f"""
WITH {STORED_ROWS_CTE} FROM stored_rows WHERE timestamp >= {AS_OF_SQL} - INTERVAL 1 DAY AND timestamp < {AS_OF_SQL}
"""


def lookup_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests listed for deletion, joined to their stored rates."""
    request_ids = read_table(spark, data_dir, "request_deletes")
    return lookups.lookup_requests_with_rates(
        Store(spark, _create_populated_store(spark, data_dir)), request_ids
    )


LOOKUP_REQUEST_RATES_SQL = """
SELECT request_id, child.id AS response_id, parent.id IS NOT NULL AS found, parent.timestamp AS request_time,
       request_type, status, error_message, currency_code, rate, child.timestamp AS rate_timestamp
FROM (SELECT DISTINCT request_id FROM request_deletes WHERE request_id IS NOT NULL) listed
LEFT JOIN responses child USING (request_id) LEFT JOIN requests parent ON parent.id = listed.request_id
"""


def expire_old_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Expire requests older than 90 days and return retained and archived row counts per table and day."""
    store_path = _create_populated_store(spark, data_dir)
    archive_path = create_scratch_folder(spark, "archive")
    return maintenance.retention_row_counts(
        *maintenance.expire_old_history(spark, store_path, archive_path, as_of)
    )


EXPIRE_OLD_HISTORY_SQL = f"""
WITH {STORED_ROWS_CTE},
judged AS (
    SELECT table_name, own.timestamp::DATE AS date,
           if(parent.id IS NULL, own.timestamp, parent.timestamp) < {AS_OF_SQL} - INTERVAL 90 DAY AS expired
    FROM stored_rows own LEFT JOIN requests parent ON parent.id = own.request_id
)
SELECT table_name, date, count(*) FILTER (expired IS NOT TRUE) AS kept_rows,
       count(*) FILTER (expired) AS archived_rows
FROM judged GROUP BY 1, 2
"""


def compact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rate table, deduplicating by request and currency, and return the result."""
    path = create_scratch_folder(spark, "store")
    loading.load_history(
        spark, path, responses=read_table(spark, data_dir, "responses")
    )
    return maintenance.compact_rates(spark, path).read(RESPONSES)


COMPACT_RATES_SQL = """
FROM responses QUALIFY request_id IS NULL OR id = max(id) OVER (PARTITION BY request_id, currency_code)
"""


def upsert_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted staged rates into the current rates table and return the result."""
    path = create_scratch_folder(spark, "current-rates")
    derived.init_current_rates(good_rates(*read_history(spark, data_dir)), path)
    return derived.read_current_rates(
        derived.upsert_current_rates(_new_good_rates(spark, data_dir), path)
    )


UPSERT_LATEST_RATES_SQL = f"""
WITH {APPENDS_CTE}
SELECT currency_code, id AS response_id, rate, timestamp,
       CASE WHEN bool_and(appended) OVER (PARTITION BY currency_code) THEN 'inserted'
            WHEN appended THEN 'updated' ELSE 'unchanged' END AS action
FROM merged_rates QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY {NEWEST_FIRST_SQL}) = 1
"""


def refresh_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily trend table with the accepted staged rates and return the result."""
    path = create_scratch_folder(spark, "daily-trends")
    derived.init_daily_trends(good_rates(*read_history(spark, data_dir)), path)
    return derived.read_daily_trends(
        derived.refresh_daily_trends(_new_good_rates(spark, data_dir), path)
    )


REFRESH_DAILY_TRENDS_SQL = f"""
WITH {APPENDS_CTE}
SELECT currency_code, timestamp::DATE AS date, {mean_rate_sql(20, 12)} AS avg_rate,
       min(rate) AS min_rate, max(rate) AS max_rate, count(*) AS sample_count,
       CASE WHEN bool_and(appended) THEN 'inserted' WHEN bool_or(appended) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged_rates GROUP BY 1, 2
"""
