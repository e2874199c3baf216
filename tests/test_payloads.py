"""Payload decoding. The bodies are made up, and many are broken on purpose."""

import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewell.functions import large_json
from ratewell.jobs.ingest import ingest
from ratewell.operators import payload_profile, payloads
from ratewell.settings import TARGET_CURRENCIES
from ratewell.sources.captures import decode_captures, get_invalid_lines
from ratewell.sources.rate_store import RESPONSES
from tests.support import (
    assert_same_rows,
    at,
    make_capture_line,
    poll,
    make_rates_body,
    collect_rows,
    table,
)

OUTCOMES = [
    ({"failure_kind": "no_api_key"}, "API key is not configured"),
    ({"failure_kind": "timeout"}, "Request timeout"),
    ({"failure_kind": "connection"}, "Connection error"),
    ({"failure_kind": "request", "failure_detail": "reset"}, "Request error: reset"),
    ({"failure_kind": "value"}, "JSON decode error: "),
    (
        {"failure_kind": "tls", "failure_detail": "it's\nbad"},
        "Unexpected error: it's\nbad",
    ),
    ({"http_status": 401}, "Invalid API key"),
    ({"http_status": 403}, "API access forbidden"),
    ({"http_status": 429}, "Rate limit exceeded"),
    ({"http_status": 500}, "Internal server error"),
    ({"http_status": 204, "http_reason": "No Content"}, "HTTP 204: No Content"),
    ({"http_status": None, "http_reason": None}, "HTTP : "),
    ({"body": make_rates_body(EUR=1) + "!"}, "Request error: invalid JSON"),
    *[
        ({"body": make_rates_body(EUR=1, GBP=7).replace("7", token)}, payloads.NOT_JSON)
        for token in ("+INF", "+Infinity")
    ],
    (
        {
            "body": make_rates_body(
                **dict.fromkeys(TARGET_CURRENCIES, 1), CHF=7
            ).replace("7", "-INF")
        },
        "Request error: invalid JSON",
    ),
    ({"body": make_rates_body(INF=1, EUR="+INF")}, None),
    ({"body": "[" * 5000 + "]" * 5000}, "Unexpected error: payload is not an object"),
    ({"body": "[" * 5000 + "]" * 4999}, "Request error: invalid JSON"),
    ({"body": "[1]"}, "Unexpected error: payload is not an object"),
    ({"body": '{"result":"error","error-type":"quota"}'}, "API Error: quota"),
    ({"body": '{"result":"error","error-type":null}'}, "API Error: None"),
    ({"body": "{}"}, "API Error: Unknown API error"),
    (
        {"body": make_rates_body(EUR=1, GBP=None)},
        "Error processing API response: invalid rate",
    ),
    ({"body": make_rates_body(CHF=1)}, "No target currencies found in API response"),
    ({"body": make_rates_body(EUR=1, CHF="junk")}, None),
]


def decode_bodies(spark, bodies, targets=TARGET_CURRENCIES):
    return payloads.decode_polls(
        table(spark, "polls", [poll(n, body=b) for n, b in enumerate(bodies, 1)]),
        targets,
    )


def test_classifies_every_poll_outcome(spark):
    polls_df = table(
        spark,
        "polls",
        [poll(n, **overrides) for n, (overrides, _) in enumerate(OUTCOMES)],
    )
    expected = [
        (n, message is None, message) for n, (_, message) in enumerate(OUTCOMES)
    ]
    assert (
        sorted(collect_rows(payloads.classify_polls(payloads.decode_polls(polls_df))))
        == expected
    )


def test_missing_targets_are_reported_up_to_first_invalid_rate(spark):
    missing_df = payloads.missing_currencies(
        decode_bodies(spark, [make_rates_body(GBP=1, RUB="n/a")])
    )
    assert collect_rows(missing_df) == [(1, "EUR"), (1, "JPY")]


def test_rates_round_half_away_from_zero_and_overflow_rejects_batch(spark):
    bodies = [
        make_rates_body(EUR=0.876543215, GBP=-0.123456785, JPY=4e-9),
        make_rates_body(EUR=1, GBP=99999999.999999996),
    ]
    rates_df = payloads.rate_rows(
        payloads.number_admitted_polls(decode_bodies(spark, bodies))
    ).orderBy("id")
    assert collect_rows(rates_df.select("rate", "batch_refused")) == [
        (Decimal("0.87654322"), False),
        (Decimal("-0.12345679"), False),
        (0, False),
        (1, True),
        (None, True),
    ]


def test_long_truncated_string_is_parsed_in_one_pass(spark):
    outcomes_df = payloads.classify_polls(
        decode_bodies(spark, ['{"note":"' + '\\"' * 500_000])
    )
    assert collect_rows(outcomes_df) == [(1, False, "Request error: invalid JSON")]


# Valid JSON fields that exceed a JVM parser limit, as (name, value, JSON type).
OVERSIZED_FIELDS = [
    ("long", "9" * 5000, "number"),
    ("k" * 60_000, "null", "null"),
    ("deep", "[" * 5000 + "]" * 5000, "array"),
    ("text", '"' + "x" * 21_000_000 + '"', "string"),
]


@pytest.mark.parametrize(
    ("name", "value", "kind"),
    OVERSIZED_FIELDS,
    ids=["number", "key", "nesting", "string"],
)
def test_oversized_fields_do_not_drop_rates(spark, path, name, value, kind):
    field = f'"{name}": {value}'
    body = f'{{{field}, "result": "success", "conversion_rates": {{"EUR": 1, {field}, "EUR": " 0.5"}}}}'
    polls_df = table(spark, "polls", [poll(1, body=body)])
    assert collect_rows(payloads.extract_rates(payloads.decode_polls(polls_df))) == [
        (1, "EUR", 1, 0.5)
    ]
    assert collect_rows(ingest(polls_df, path).read(RESPONSES).select("rate")) == [
        (Decimal("0.5"),)
    ]
    field_types = {
        row[:2] for row in collect_rows(payload_profile.payload_schema_drift(polls_df))
    }
    assert field_types == {
        (name, kind),
        ("result", "string"),
        ("conversion_rates", "object"),
    }
    catalog_df = payload_profile.payload_currency_catalog(
        polls_df, table(spark, "currencies", [])
    )
    assert {row[:3] for row in collect_rows(catalog_df)} == {
        ("EUR", 1, 1),
        (name, 1, kind != "number"),
    }

    lines = [
        f"{{{field}, {make_capture_line(1, body=body)[1:]}",
        f"{{{field}}}",
        f"{{{field}",
    ]
    captures_df = decode_captures(
        table(spark, "landed_lines", [(1, *entry) for entry in enumerate(lines)])
    )
    assert [
        row[4:] == poll(1, body=body)
        for row in collect_rows(captures_df.filter("valid"))
    ] == [True]
    assert collect_rows(get_invalid_lines(captures_df)["line_no", "reject_reason"]) == [
        (1, "not_a_poll"),
        (2, "not_json"),
    ]


def test_bodies_within_jvm_limits_skip_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(large_json, "split_members", lambda text: 1 / 0)
    bodies = [
        make_rates_body(EUR=1, note="x" * 5000),
        make_rates_body(EUR=None, note="x" * 5000),
        "cut off",
    ]
    assert [
        ok
        for _, ok, _ in sorted(
            collect_rows(payloads.classify_polls(decode_bodies(spark, bodies)))
        )
    ] == [True, False, False]
    with pytest.raises(Exception, match="division by zero"):
        decode_bodies(spark, ["[" * 5000]).collect()


def test_generated_ids_do_not_overflow_for_extreme_poll_ids(spark):
    poll_ids = [-(2**63), 1_704_067_200_000_000_000, 2**62, 2**63 - 1]
    polls_df = payloads.number_admitted_polls(
        payloads.decode_polls(table(spark, "polls", map(poll, poll_ids)))
    )
    assert sorted(
        collect_rows(payloads.request_log(polls_df)["id", "poll_id"])
    ) == list(enumerate(sorted(poll_ids * 2), 1))
    rate_ids = [1, 2, 7, 8, 13, 14, 19, 20]
    assert sorted(collect_rows(payloads.rate_rows(polls_df)["id", "poll_id"])) == list(
        zip(rate_ids, sorted(poll_ids * 2))
    )


def test_capture_timestamps_require_time_of_day_but_not_seconds(spark):
    timestamps = ["2024-01-01T10:00", "2024-01-01", "2024-01-01T10:00Z"]
    lines_df = table(
        spark,
        "landed_lines",
        [
            (1, n, make_capture_line(1, requested_at=ts))
            for n, ts in enumerate(timestamps)
        ],
    )
    assert collect_rows(decode_captures(lines_df).select("requested_at")) == [
        (at(hours=10),),
        (None,),
        (None,),
    ]


def test_target_currencies_are_configurable(spark):
    rates_df = payloads.extract_rates(
        decode_bodies(
            spark, [make_rates_body(EUR=None, CNY=7, CHF=True)], ["CHF", "CNY"]
        )
    )
    assert collect_rows(rates_df) == [(1, "CHF", 1, 1.0), (1, "CNY", 2, 7.0)]


@pytest.mark.parametrize("targets", [[], ["EUR", "eur"], ["EURO"], ["'"]], ids=str)
def test_invalid_targets_are_rejected(spark, targets):
    with pytest.raises(ValueError, match="Targets must be"):
        decode_bodies(spark, [], targets)


def reference_decode(body):
    """Decode a body with Python's JSON parser and return the target rates or an error message."""
    try:
        payload = json.loads(body)
    except ValueError:
        return payloads.NOT_JSON
    match payload:
        case {"result": "success", "conversion_rates": None | int() | float()}:
            return payloads.INVALID_RATE
        case {"result": "success", "conversion_rates": dict(rates)}:
            try:
                return {
                    code: float(rates[code])
                    for code in rates.keys() & TARGET_CURRENCIES
                } or payloads.NO_TARGETS
            except (TypeError, ValueError):
                return payloads.INVALID_RATE
        case {"result": "success"}:
            return payloads.NO_TARGETS
        case dict():
            return "API Error: Unknown API error"
    return payloads.NOT_AN_OBJECT


TEXTS = st.text('01.eE+- \t"\\~{}[]:,é😀', max_size=6) | st.sampled_from(
    ["true", "null", "NaN", "-inf", "Infinity"]
)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | st.floats()
    | TEXTS
    | st.floats().map(repr)
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(TEXTS, inner, max_size=2),
)
NUMBERS = st.floats(allow_nan=False, allow_infinity=False)


def to_json_object(pairs):
    return "{" + ",".join(f"{json.dumps(name)}:{text}" for name, text in pairs) + "}"


@st.composite
def bodies(draw):
    rates = [
        (code, json.dumps(draw(NUMBERS)))
        for code in TARGET_CURRENCIES
        if draw(st.integers(0, 9))
    ]
    rates += draw(
        st.lists(
            st.tuples(
                st.sampled_from(TARGET_CURRENCIES) | TEXTS, VALUES.map(json.dumps)
            ),
            max_size=2,
        )
    )
    extra_field = st.tuples(
        st.sampled_from(["result", "conversion_rates", "seal", "items"]) | TEXTS,
        VALUES.map(json.dumps),
    )
    fields = [
        ("result", '"success"'),
        ("conversion_rates", to_json_object(rates)),
        *draw(st.lists(extra_field, max_size=2)),
    ]
    body = to_json_object(draw(st.permutations(fields)))
    if draw(st.integers(0, 3)) == 3:
        position = draw(st.integers(0, len(body)))
        inserted = draw(st.sampled_from(['"', "\\", "]", "}", ",", " ", ""]))
        body = body[:position] + inserted + body[position + draw(st.booleans()) :]
    return body


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(bodies(), min_size=25, max_size=25))
def test_decoding_matches_python_reference(spark, batch):
    rows = collect_rows(
        decode_bodies(spark, batch)
        .select("poll_id", "error_message", "rates")
        .orderBy("poll_id")
    )
    for body, (_, message, rates) in zip(batch, rows, strict=True):
        expected = reference_decode(body)
        if isinstance(expected, str):
            assert message == expected, body
        else:
            assert message is None, body
            assert_same_rows(
                [(entry["currency_code"], entry["rate"]) for entry in rates],
                expected.items(),
            )


@settings(
    max_examples=500,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(bodies() | VALUES.map(json.dumps))
def test_fallback_parser_matches_json_loads(body):
    is_json, members = large_json.split_members(body)
    try:
        expected = json.loads(body)
    except ValueError:
        assert (is_json, members) == (False, None)
    else:
        actual = members and {name: json.loads(text) for name, text in members.items()}
        assert is_json and repr(actual) == repr(
            expected if isinstance(expected, dict) else None
        )
