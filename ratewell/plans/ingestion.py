"""Queries that ingest captured polls into a store and read the results back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewell.jobs import ingest as jobs
from ratewell.jobs.loading import load_history
from ratewell.plans.common import NEWEST_FIRST_SQL, storable_sql
from ratewell.plans.polls import DECODED_CTE
from ratewell.sources.rate_store import INGESTED_POLLS, RESPONSES
from ratewell.sources.scratch import create_scratch_folder
from ratewell.sources.tables import read_for_parsing, read_history

NEW_TARGETS = ("CHF", "CNY")


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captured polls into an empty store and return the resulting requests and rates."""
    store = jobs.ingest(
        read_for_parsing(spark, data_dir, "polls"),
        create_scratch_folder(spark, "store"),
    )
    return jobs.read_ingested_rows(store)


INGEST_SQL = f"""
WITH {DECODED_CTE},
logged AS (SELECT *, row_number() OVER (ORDER BY poll_id, step) AS request_id FROM audit_rows)
SELECT logged.poll_id, status, currency_code, request_id, logged.timestamp AS request_time,
       'currency_rates' AS request_type, error_message, rate, rounded.timestamp AS rate_timestamp
FROM logged LEFT JOIN rounded ON rounded.poll_id = logged.poll_id AND step = 2 AND NOT batch_refused
"""


def collection_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append captured polls to the stored history and return the latest rates and request statistics."""
    store = load_history(
        spark, create_scratch_folder(spark, "store"), *read_history(spark, data_dir)
    )
    return jobs.run_collection_cycle(
        read_for_parsing(spark, data_dir, "polls"), store.path
    )


COLLECTION_CYCLE_SQL = f"""
WITH {DECODED_CTE},
all_requests AS (
    SELECT (0, id) AS id, timestamp, status FROM requests
    UNION ALL SELECT (1, 2 * poll_id + step), timestamp, status FROM audit_rows
),
all_rates AS (
    SELECT (0, id) AS id, currency_code, rate, timestamp,
           request_id IN (SELECT id FROM requests WHERE status = 'success') AS good
    FROM responses
    UNION ALL SELECT (1, poll_id), currency_code, rate, timestamp, true FROM rounded WHERE NOT batch_refused
),
newest AS (FROM all_requests ORDER BY {NEWEST_FIRST_SQL} LIMIT 100)
SELECT currency_code, rate, timestamp,
       (SELECT count(*) FROM newest WHERE status = 'success') AS success_count,
       (SELECT count(*) FROM newest WHERE status = 'error') AS error_count,
       (SELECT count(*) FROM all_requests) AS request_rows, (SELECT count(*) FROM all_rates) AS response_rows
FROM all_rates WHERE good
QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY {NEWEST_FIRST_SQL}) = 1
"""


def backfill_new_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill CHF and CNY from the payloads of ingested polls and return the stored rates."""
    polls = read_for_parsing(spark, data_dir, "polls")
    store = jobs.ingest(polls, create_scratch_folder(spark, "store"))
    store = jobs.backfill_targets(polls, store.path, NEW_TARGETS)
    is_backfilled = F.col("currency_code").isin(*NEW_TARGETS).alias("added")
    rates = store.read(RESPONSES).join(store.read(INGESTED_POLLS), "request_id")
    return rates.select("poll_id", "currency_code", "rate", "timestamp", is_backfilled)


BACKFILL_NEW_TARGETS_SQL = f"""
WITH {DECODED_CTE},
stored AS (FROM rounded WHERE NOT batch_refused)
SELECT poll_id, currency_code, rate, timestamp, false AS added FROM stored
UNION ALL
SELECT poll_id, currency_code, {storable_sql("rate")} AS kept, completed_at, true
FROM offers JOIN verdicts USING (poll_id)
WHERE currency_code IN {NEW_TARGETS} AND kept IS NOT NULL AND poll_id IN (SELECT poll_id FROM stored)
"""
