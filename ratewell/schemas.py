"""Explicit schemas for the input tables. Schemas are never inferred from files."""

RATE_TYPE = "decimal(16,8)"

REQUESTS_SCHEMA = "id bigint, timestamp timestamp_ntz, request_type string, status string, error_message string"
RESPONSES_SCHEMA = f"id bigint, request_id bigint, currency_code string, rate {RATE_TYPE}, timestamp timestamp_ntz"
POLLS_SCHEMA = (
    "poll_id bigint, requested_at timestamp_ntz, completed_at timestamp_ntz, failure_kind string, "
    "failure_detail string, http_status int, http_reason string, body string, probe_ok boolean"
)
LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
STAGED_REQUESTS_SCHEMA = f"row_id bigint, {REQUESTS_SCHEMA}"
STAGED_RATES_SCHEMA = "row_id bigint, id bigint, request_id bigint, currency_code string, rate double, timestamp timestamp_ntz"

TABLE_SCHEMAS = {
    "requests": REQUESTS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "polls": POLLS_SCHEMA,
    "landed_lines": LINES_SCHEMA,
    "log_lines": LINES_SCHEMA,
    "staged_requests": STAGED_REQUESTS_SCHEMA,
    "staged_rates": STAGED_RATES_SCHEMA,
    "request_deletes": "request_id bigint, asked_at timestamp_ntz",
    "currencies": "currency_code string, currency_name string, minor_units int",
    "events": "event_id bigint, ts timestamp_ntz, value double",
}
