"""Transform raw polls into statuses, audit rows and rate rows.

:func:`decode_polls` parses each payload once. Downstream functions take its output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.functions import json
from ratewell.functions.large_json import reparse_members
from ratewell.functions.numbers import to_storable_rate
from ratewell.operators.sequence import with_row_number
from ratewell.settings import (
    ERROR,
    MAX_CODE_LENGTH,
    PENDING,
    REQUEST_TYPE,
    SUCCESS,
    TARGET_CURRENCIES,
)
from ratewell.sources.scratch import checkpoint

# The provider's payload fields.
RESULT_FIELD = "result"
ERROR_FIELD = "error-type"
RATES_FIELD = "conversion_rates"

# Audit log error message templates; each {} is filled with a failure detail.
FAILURE_MESSAGES = {
    "no_api_key": "API key is not configured",
    "timeout": "Request timeout",
    "connection": "Connection error",
    "request": "Request error: {}",
    "value": "JSON decode error: {}",
}
OTHER_FAILURE = "Unexpected error: {}"
HTTP_MESSAGES = {
    401: "Invalid API key",
    403: "API access forbidden",
    429: "Rate limit exceeded",
    500: "Internal server error",
}
OTHER_HTTP_STATUS = "HTTP {}: {}"
NOT_JSON = "Request error: invalid JSON"
NOT_AN_OBJECT = "Unexpected error: payload is not an object"
PROVIDER_ERROR = "API Error: {}"
ABSENT_ERROR_TYPE = "Unknown API error"
NULL_ERROR_TYPE = "None"
INVALID_RATE = "Error processing API response: invalid rate"
NO_TARGETS = "No target currencies found in API response"

# A polling cycle writes to the store unless its health probe failed.
ADMITTED = "probe_ok IS NOT FALSE"
ANSWERED = "failure_kind IS NULL AND http_status <=> 200"

# Patterns for numeric strings. A plain cast would also accept "1d" and "0x1p3".
_FINITE = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER = rf"(?iU)\A\s*+({_FINITE}|[+-]?+inf(?:inity)?+)\s*+\z"
_NOT_A_NUMBER = r"(?iU)\A\s*+[+-]?+nan\s*+\z"


def is_success_sql(members: str) -> str:
    """Build a SQL predicate that checks whether a payload's ``members`` report success."""
    return (
        f"{json.get_member(members, json.key(RESULT_FIELD))} <=> {json.key('success')}"
    )


def with_json_members(polls: DataFrame, condition: str = "true") -> DataFrame:
    """Parse the JSON body, regardless of size, for rows matching the SQL ``condition``.

    Adds ``is_json``, ``members`` (the top-level object's members), ``offered`` (the raw rates token) and ``offers``
    (the rates object's members).
    """
    unparsed_body = f"CASE WHEN ({condition}) AND isnull(members) THEN {json.mark_strings('body')} END"
    steps = {
        "members": F.expr(f"CASE WHEN {condition} THEN {json.members('body')} END"),
        "reread": reparse_members(
            F.expr(unparsed_body), json.string_token(RATES_FIELD)
        ),
        "is_json": F.expr(
            f"isnotnull(members) OR coalesce(reread.is_json, {json.is_json('body')})"
        ),
    }
    for name, column in steps.items():
        polls = polls.withColumn(name, column)
    return (
        polls.withColumn("members", F.coalesce("members", "reread.members"))
        .withColumn(
            "offered", F.expr(json.get_member("members", json.key(RATES_FIELD)))
        )
        .withColumn(
            "offers",
            F.expr(f"coalesce(reread.nested, {json.nested_members('offered')})"),
        )
    )


def decode_polls(
    polls: DataFrame, targets: Sequence[str] = TARGET_CURRENCIES
) -> DataFrame:
    """Decode payloads into one row per distinct poll, dropping the body.

    Returns ``poll_id``, both timestamps, ``admitted``, ``error_message`` (null on success),
    ``rates`` (``pos``, ``currency_code`` and ``rate`` of each parseable target, even in a failed poll)
    and ``missing`` (the absent targets that precede the first unparseable one).

    Deduplication runs after decoding so the bodies, which are most of the data, are never shuffled. It also
    stops Spark from pushing later filters down to the scan, where each would repeat the parsing.
    """
    _validate_targets(targets)
    codes = "array({})".format(", ".join(f"'{code}'" for code in targets))
    rates = f"transform(numbers, (rate, i) -> struct(i + 1 AS pos, {codes}[i] AS currency_code, rate AS rate))"
    poll_columns = [
        "poll_id",
        "requested_at",
        "completed_at",
        "admitted",
        "error_message",
    ]
    message = F.when(F.expr(ANSWERED), _payload_error(len(targets))).otherwise(
        _transport_error()
    )
    return (
        _parse_target_rates(polls, targets)
        .withColumns({"admitted": F.expr(ADMITTED), "error_message": message})
        .select(*poll_columns, "numbers", "checked")
        .dropDuplicates(["poll_id"])
        .selectExpr(
            *poll_columns,
            f"filter({rates}, each -> isnotnull(each.rate)) AS rates",
            f"filter({codes}, (code, i) -> isnull(numbers[i]) AND i < checked) AS missing",
        )
    )


def classify_polls(decoded: DataFrame) -> DataFrame:
    """Return each poll's success flag and error message."""
    return decoded.select("poll_id", _succeeded().alias("ok"), "error_message")


def poll_health(decoded: DataFrame) -> DataFrame:
    """Return whether each poll would pass as a health probe and whether its own probe allowed it to write."""
    return decoded.select("poll_id", _succeeded().alias("healthy"), "admitted")


def extract_rates(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the unrounded target rates of each successful poll, followed by its ``extra_cols``."""
    rates = decoded.filter(_succeeded()).select(
        "poll_id", *extra_cols, F.inline("rates")
    )
    return rates.select("poll_id", "currency_code", "pos", "rate", *extra_cols)


def missing_currencies(decoded: DataFrame) -> DataFrame:
    """Return the target currencies missing from payloads that the provider reported as successful."""
    return decoded.select("poll_id", F.explode("missing").alias("currency_code"))


def number_admitted_polls(decoded: DataFrame) -> DataFrame:
    """Number admitted polls in ``poll_id`` order as ``serial``, so derived ids stay in range for any ``poll_id``."""
    return with_row_number(checkpoint(decoded.filter("admitted")), "poll_id")


def request_log(polls: DataFrame, after_id: int = 0) -> DataFrame:
    """Build two audit rows per poll from :func:`number_admitted_polls`: pending at start, outcome at completion.

    The poll with ``serial`` n is assigned the n-th pair of ids after ``after_id``.
    """

    def build_audit_row(
        status: Column, row_id: Column, timestamp_col: str, message: Column
    ) -> Column:
        return F.struct(
            status.alias("status"),
            row_id.alias("id"),
            F.col(timestamp_col).alias("timestamp"),
            F.lit(REQUEST_TYPE).alias("request_type"),
            message.alias("error_message"),
        )

    outcome_row_id = outcome_id(after_id)
    rows = F.array(
        build_audit_row(
            F.lit(PENDING), outcome_row_id - 1, "requested_at", F.lit(None)
        ),
        build_audit_row(
            F.when(_succeeded(), SUCCESS).otherwise(ERROR),
            outcome_row_id,
            "completed_at",
            F.col("error_message"),
        ),
    )
    return polls.select("poll_id", F.inline(rows))


def outcome_id(after_id: int) -> Column:
    """Return the id :func:`request_log` assigns to a poll's outcome row; its pending row has the preceding id."""
    return F.col("serial") * 2 + after_id


def rounded_rates(decoded: DataFrame) -> DataFrame:
    """Explode admitted, successful polls into rows with ``pos``, ``currency_code``, ``rate`` and ``timestamp``.

    Rates are rounded to 8 decimal places. An unstorable rate becomes null and sets ``batch_refused`` on all rows
    of its poll.
    """
    return (
        decoded.filter(F.col("admitted") & _succeeded())
        .withColumn("batch_refused", _has_unstorable_rate())
        .select("*", F.inline("rates"))
        .withColumns(
            {
                "rate": to_storable_rate(F.col("rate")),
                "timestamp": F.col("completed_at"),
            }
        )
    )


def rate_rows(
    polls: DataFrame,
    *extra_cols: str,
    width: int = len(TARGET_CURRENCIES),
    after_id: int = 0,
) -> DataFrame:
    """Return :func:`rounded_rates` for the output of :func:`number_admitted_polls`, with ids and ``extra_cols``.

    The poll with ``serial`` n is assigned ids from the n-th block of ``width`` ids after ``after_id``.
    """
    row_id = ((F.col("serial") - 1) * width + F.col("pos") + after_id).alias("id")
    return rounded_rates(polls).select(
        "poll_id",
        "currency_code",
        row_id,
        "rate",
        "timestamp",
        "batch_refused",
        *extra_cols,
    )


def refused_rates(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the :func:`extract_rates` rows of batches the store rejects, each with a ``reject_reason``."""
    reason = F.when(
        to_storable_rate(F.col("rate")).isNull(), "rate_out_of_range"
    ).otherwise("batch_rejected")
    return extract_rates(
        decoded.filter(_has_unstorable_rate()), *extra_cols
    ).withColumn("reject_reason", reason)


def _has_unstorable_rate() -> Column:
    return F.exists("rates", lambda x: to_storable_rate(x["rate"]).isNull())


def _succeeded() -> Column:
    return F.col("error_message").isNull()


def _validate_targets(targets: Sequence[str]) -> None:
    well_formed = all(
        code.isalnum() and len(code) <= MAX_CODE_LENGTH for code in targets
    )
    if (
        not targets
        or not well_formed
        or len({code.lower() for code in targets}) < len(targets)
    ):
        raise ValueError(
            f"Targets must be distinct codes of 1 to {MAX_CODE_LENGTH} characters: {targets!r}"
        )


def _parse_target_rates(polls: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Add ``numbers`` (a double or null per target), ``checked``, ``complete`` and ``members``.

    Most payloads are *complete*: successful, with a plain number for every target. These take a fast path, a single
    parse that skips all other fields. Only the remaining payloads are fully parsed into ``members``.
    ``checked`` counts the leading targets that are absent or parseable; it is null unless the result is success.
    """
    rate_schema = ", ".join(f"`{code}` string" for code in targets)
    fast_parse = json.parse_object(
        "body", f"{RESULT_FIELD} string, {RATES_FIELD} struct<{rate_schema}>"
    )
    rate_strings = "array({})".format(
        ", ".join(f"usual.{RATES_FIELD}.`{code}`" for code in targets)
    )
    all_numeric = rf"array_join({rate_strings}, ',', '') RLIKE r'\A{_FINITE}(?:,{_FINITE}){{{len(targets) - 1}}}\z'"
    rate_tokens = "array({})".format(
        ", ".join(json.get_member("offers", json.key(code)) for code in targets)
    )
    invalid_flags = "zip_with(written, numbers, (token, number) -> isnotnull(token) AND isnull(number))"
    polls = polls.withColumn(
        "usual", F.expr(f"CASE WHEN {ANSWERED} THEN {fast_parse} END")
    )
    polls = polls.withColumn(
        "complete",
        F.expr(f"(usual.{RESULT_FIELD} = 'success' AND {all_numeric}) IS TRUE"),
    )
    polls = with_json_members(polls, f"{ANSWERED} AND NOT complete")
    steps = {
        "written": rate_tokens,
        "numbers": f"""if(complete, CAST({rate_strings} AS array<double>),
            transform(written, token -> {_to_rate("token")}))""",
        "checked": f"""CASE WHEN complete THEN {len(targets)}
            WHEN NOT {is_success_sql("members")} THEN NULL
            WHEN {json.kind("offered")} IN ('null', 'number', 'boolean') THEN 0
            ELSE array_position(array_append({invalid_flags}, true), true) - 1 END""",
    }
    for name, sql in steps.items():
        polls = polls.withColumn(name, F.expr(sql))
    return polls


def _to_rate(token: str) -> str:
    """Build SQL that casts a JSON number, numeric string or boolean to double; anything else becomes null."""
    text = json.token_text(token)
    return f"""CASE WHEN {token} IN ('true', 'false') THEN double(boolean({token}))
        WHEN {text} RLIKE r'{_NUMBER}' THEN try_cast(regexp_extract({text}, r'{_NUMBER}') AS double)
        WHEN {text} RLIKE r'{_NOT_A_NUMBER}' THEN double('NaN') END"""


def _transport_error() -> Column:
    """Return the error message for a poll that did not receive an HTTP 200 response."""
    cases = {
        f"failure_kind = '{kind}'": _format_message_sql(text, "failure_detail")
        for kind, text in FAILURE_MESSAGES.items()
    }
    cases["isnotnull(failure_kind)"] = _format_message_sql(
        OTHER_FAILURE, "failure_detail"
    )
    cases |= {
        f"http_status = {status}": _format_message_sql(text)
        for status, text in HTTP_MESSAGES.items()
    }
    cases["true"] = _format_message_sql(
        OTHER_HTTP_STATUS, "string(http_status)", "http_reason"
    )
    return _case_when(cases)


def _payload_error(target_count: int) -> Column:
    """Return the error message for a payload parsed by :func:`_parse_target_rates`, or null if it is valid."""
    error_type = json.get_member("members", json.key(ERROR_FIELD))
    cause = (
        f"if({error_type} = 'null', '{NULL_ERROR_TYPE}', {json.token_text(error_type)})"
    )
    return _case_when(
        {
            "complete": "NULL",
            "isnull(members)": f"if(is_json, {_format_message_sql(NOT_AN_OBJECT)}, {_format_message_sql(NOT_JSON)})",
            "isnull(checked)": _format_message_sql(
                PROVIDER_ERROR, f"coalesce({cause}, '{ABSENT_ERROR_TYPE}')"
            ),
            f"checked < {target_count}": _format_message_sql(INVALID_RATE),
            "isnull(array_max(numbers))": _format_message_sql(NO_TARGETS),
        }
    )


def _case_when(cases: Mapping[str, str]) -> Column:
    return F.expr(
        f"CASE {' '.join(f'WHEN {condition} THEN {result}' for condition, result in cases.items())} END"
    )


def _format_message_sql(template: str, *details: str) -> str:
    """Build SQL that fills a message template's placeholders, rendering null details as empty strings."""
    return "concat_ws('', '{}')".format(
        template.format(*[f"', {detail}, '" for detail in details])
    )
