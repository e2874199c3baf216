"""Queries that decode captured polls."""

from pyspark.sql import DataFrame, SparkSession

from ratewell.jobs.ingest import quarantine_lines
from ratewell.operators import payload_profile, payloads
from ratewell.plans.common import TARGETS_CTE, storable_sql
from ratewell.sources.captures import decode_captures
from ratewell.sources.rate_store import open_for_writing
from ratewell.sources.scratch import checkpoint, create_scratch_folder
from ratewell.sources.tables import read_for_parsing, read_table


def _members_sql(source: str, key_cols: str, json_col: str) -> str:
    """Build SQL that explodes JSON objects into one row per member, keeping the last value for duplicate keys."""
    return f"""
    SELECT {key_cols}, member.key AS name, member.type AS kind, member.value, member.value ->> '$' AS text
    FROM {source}, json_each({json_col}) member
    QUALIFY row_number() OVER (PARTITION BY {key_cols}, member.key ORDER BY member.id DESC) = 1"""


def _object_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


OFFERS_CTE = rf"""fetches AS (
    SELECT DISTINCT *, failure_kind IS NULL AND http_status = 200 AS answered,
           probe_ok IS NOT FALSE AS admitted, {_object_sql("body")} AS document
    FROM polls
),
fields AS ({_members_sql("fetches", "poll_id", "document")}),
called_successful AS (
    SELECT poll_id, offered.kind, if(offered.kind = 'OBJECT', offered.value, NULL) AS offered
    FROM fetches JOIN (FROM fields WHERE name = 'result' AND text = 'success') USING (poll_id)
    LEFT JOIN (FROM fields WHERE name = 'conversion_rates') offered USING (poll_id)
    WHERE answered
),
offers AS (
    SELECT poll_id, name AS currency_code, kind,
           CASE WHEN kind = 'BOOLEAN' THEN text::BOOLEAN::DOUBLE
                WHEN regexp_full_match(text, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
                THEN regexp_replace(text, '\s', '', 'g')::DOUBLE END AS rate
    FROM ({_members_sql("called_successful", "poll_id", "offered")})
)"""

DECODED_CTE = f"""{TARGETS_CTE},
{OFFERS_CTE},
target_offers AS (FROM offers JOIN targets USING (currency_code)),
verdicts AS (
    SELECT poll_id, requested_at, completed_at, admitted, CASE
        WHEN failure_kind = 'no_api_key' THEN 'API key is not configured'
        WHEN failure_kind = 'timeout' THEN 'Request timeout'
        WHEN failure_kind = 'connection' THEN 'Connection error'
        WHEN failure_kind = 'request' THEN concat('Request error: ', failure_detail)
        WHEN failure_kind = 'value' THEN concat('JSON decode error: ', failure_detail)
        WHEN failure_kind IS NOT NULL THEN concat('Unexpected error: ', failure_detail)
        WHEN http_status = 401 THEN 'Invalid API key'
        WHEN http_status = 403 THEN 'API access forbidden'
        WHEN http_status = 429 THEN 'Rate limit exceeded'
        WHEN http_status = 500 THEN 'Internal server error'
        WHEN http_status IS DISTINCT FROM 200 THEN concat('HTTP ', http_status, ': ', http_reason)
        WHEN json_valid(body) IS NOT TRUE THEN 'Request error: invalid JSON'
        WHEN document IS NULL THEN 'Unexpected error: payload is not an object'
        WHEN poll_id NOT IN (SELECT poll_id FROM called_successful) THEN
            'API Error: ' || coalesce(cause.text, if(cause.kind = 'NULL', 'None', 'Unknown API error'))
        WHEN poll_id IN (SELECT poll_id FROM called_successful WHERE kind NOT IN ('OBJECT', 'ARRAY', 'VARCHAR')
                         UNION ALL SELECT poll_id FROM target_offers WHERE rate IS NULL)
            THEN 'Error processing API response: invalid rate'
        WHEN poll_id NOT IN (SELECT poll_id FROM target_offers)
            THEN 'No target currencies found in API response'
    END AS error_message
    FROM fetches LEFT JOIN (FROM fields WHERE name = 'error-type') cause USING (poll_id)
),
captured AS (FROM target_offers JOIN verdicts USING (poll_id) WHERE error_message IS NULL),
audit_rows AS (
    SELECT poll_id, 'pending' AS status, 1 AS step, requested_at AS timestamp, NULL AS error_message
    FROM verdicts WHERE admitted
    UNION ALL
    SELECT poll_id, if(error_message IS NULL, 'success', 'error'), 2, completed_at, error_message
    FROM verdicts WHERE admitted
),
rounded AS (
    SELECT *, bool_or(rate IS NULL) OVER (PARTITION BY poll_id) AS batch_refused
    FROM (SELECT poll_id, currency_code, pos, {storable_sql("rate")} AS rate, completed_at AS timestamp
          FROM captured WHERE admitted)
)"""


def _load_decoded_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.decode_polls(read_for_parsing(spark, data_dir, "polls"))


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw capture lines into typed poll records, flagging and quarantining malformed lines."""
    captures = checkpoint(
        decode_captures(read_for_parsing(spark, data_dir, "landed_lines"))
    )
    store = open_for_writing(spark, create_scratch_folder(spark, "store"))
    quarantine_lines(store, captures)
    store.publish()
    return captures.drop("line")


READ_POLLS_SQL = rf"""
WITH lines AS (SELECT *, {_object_sql("line")} AS document FROM landed_lines WHERE trim(line, ' ') <> ''),
members AS (
    SELECT *, if(kind IN ('BIGINT', 'UBIGINT'), try_cast(text AS BIGINT), NULL) AS number,
           if(regexp_full_match(text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?'),
              try_cast(text AS TIMESTAMP), NULL) AS moment
    FROM ({_members_sql("lines", "file_id, line_no", "document")}) WHERE kind <> 'NULL'
),
sound AS (
    SELECT file_id, line_no,
           max(number) FILTER (name = 'poll_id') AS poll_id,
           max(moment) FILTER (name = 'requested_at') AS requested_at,
           max(moment) FILTER (name = 'completed_at') AS completed_at,
           max(text) FILTER (name = 'failure_kind') AS failure_kind,
           max(text) FILTER (name = 'failure_detail') AS failure_detail,
           max(try_cast(number AS INTEGER)) FILTER (name = 'http_status') AS http_status,
           max(text) FILTER (name = 'http_reason') AS http_reason,
           max(text) FILTER (name = 'body') AS body,
           max(text = 'true') FILTER (name = 'probe_ok') AS probe_ok
    FROM members GROUP BY file_id, line_no
    HAVING poll_id IS NOT NULL AND requested_at IS NOT NULL AND completed_at IS NOT NULL
       AND NOT bool_or(name = 'http_status' AND try_cast(number AS INTEGER) IS NULL)
       AND NOT bool_or(name = 'probe_ok' AND kind <> 'BOOLEAN')
)
SELECT file_id, line_no, poll_id IS NOT NULL AS valid, sound.* EXCLUDE (file_id, line_no)
FROM lines LEFT JOIN sound USING (file_id, line_no)
"""


def classify_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success flag and error message for each captured poll."""
    return payloads.classify_polls(_load_decoded_polls(spark, data_dir))


CLASSIFY_POLLS_SQL = f"""
WITH {DECODED_CTE} SELECT poll_id, error_message IS NULL AS ok, error_message FROM verdicts
"""


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each poll is healthy and whether it is admitted (its cycle may write to the store)."""
    return payloads.poll_health(_load_decoded_polls(spark, data_dir))


POLL_HEALTH_SQL = f"""
WITH {DECODED_CTE} SELECT poll_id, error_message IS NULL AS healthy, admitted FROM verdicts
"""


def extract_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unrounded target currency rates from each successful payload."""
    return payloads.extract_rates(_load_decoded_polls(spark, data_dir))


EXTRACT_RATES_SQL = (
    f"WITH {DECODED_CTE} SELECT poll_id, currency_code, pos, rate FROM captured"
)


def missing_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target currencies missing from payloads that the provider reported as successful."""
    return payloads.missing_currencies(_load_decoded_polls(spark, data_dir))


MISSING_CURRENCIES_SQL = f"""
WITH {DECODED_CTE}
SELECT poll_id, currency_code FROM called_successful payload, targets
WHERE coalesce(kind, 'OBJECT') IN ('OBJECT', 'ARRAY', 'VARCHAR') AND NOT EXISTS (
    FROM target_offers offer WHERE offer.poll_id = payload.poll_id
    AND (offer.pos = targets.pos OR offer.pos < targets.pos AND offer.rate IS NULL)
)
"""


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pending and outcome audit rows for each admitted poll."""
    return payloads.request_log(
        payloads.number_admitted_polls(_load_decoded_polls(spark, data_dir))
    )


_SERIALS_SQL = "(SELECT poll_id, row_number() OVER (ORDER BY poll_id) AS serial FROM verdicts WHERE admitted)"

REQUEST_LOG_SQL = f"""
WITH {DECODED_CTE}
SELECT poll_id, status, 2 * (serial - 1) + step AS id, timestamp, 'currency_rates' AS request_type,
       error_message
FROM audit_rows JOIN {_SERIALS_SQL} USING (poll_id)
"""


def rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates from admitted, successful polls to 8 decimal places, flagging batches the store would reject."""
    return payloads.rate_rows(
        payloads.number_admitted_polls(_load_decoded_polls(spark, data_dir))
    )


RATE_ROWS_SQL = f"""
WITH {DECODED_CTE}
SELECT poll_id, currency_code, 6 * (serial - 1) + pos AS id, rate, timestamp, batch_refused
FROM rounded JOIN {_SERIALS_SQL} USING (poll_id)
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level payload fields with their JSON types and first and last seen timestamps."""
    return payload_profile.payload_schema_drift(
        read_for_parsing(spark, data_dir, "polls")
    )


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {OFFERS_CTE}
SELECT name AS field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS poll_count, min(completed_at) AS first_seen, max(completed_at) AS last_seen
FROM fields JOIN fetches USING (poll_id) GROUP BY 1, 2
"""


def payload_currency_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the currencies returned by the provider with the currency catalog."""
    polls = read_for_parsing(spark, data_dir, "polls")
    currencies = read_table(spark, data_dir, "currencies")
    return payload_profile.payload_currency_catalog(polls, currencies)


PAYLOAD_CURRENCY_CATALOG_SQL = f"""
WITH {OFFERS_CTE}
SELECT currency_code, count(poll_id) AS poll_count,
       count(*) FILTER (kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS non_number_count,
       min(completed_at) AS first_seen, max(completed_at) AS last_seen, count(listed) > 0 AS in_catalog
FROM offers JOIN fetches USING (poll_id)
FULL JOIN (SELECT currency_code, true AS listed FROM currencies) USING (currency_code)
GROUP BY 1
"""
