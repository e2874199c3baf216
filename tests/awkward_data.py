"""Small synthetic input tables with ties, skewed keys, boundary values and malformed text."""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratewell import schemas
from ratewell.settings import TARGET_CURRENCIES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.RATE_TYPE: pa.decimal128(16, 8),
}

FIRST_DAY = datetime(2023, 12, 10)
NUM_DAYS = 55
SKEWED_TIMESTAMP = datetime(2024, 1, 5, 12)
MICROSECOND = timedelta(microseconds=1)
# Report cut-offs, and local times that are ambiguous or nonexistent due to daylight saving.
BOUNDARY_TIMESTAMPS = [
    datetime(2023, 11, 2),
    datetime(2024, 1, 24),
    datetime(2024, 1, 30),
    datetime(2024, 1, 30, 23, 50),
    datetime(2024, 1, 31),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 3, 10, 2, 30),
]
BOUNDARY_OFFSETS = [
    timedelta(minutes=m) + MICROSECOND * t
    for m in (0, 5, 10, 15, 60, 1440)
    for t in (-1, 0, 0, 1)
]
BASELINE_RATES = {
    "EUR": 0.9,
    "GBP": 0.8,
    "JPY": 150,
    "RUB": 90,
    "CAD": 1.3,
    "AUD": 1.5,
    "CHF": 0.88,
    "USD": 1,
}
BASELINE_RATES |= {"eur": 0.9, "": 2, "€": 3, "😀": 4, "￿": 5, "BIG": 4e7, "TNY": 3e-8}
EDGE_CASE_RATES = [
    "0",
    "-1.5",
    "0.00000001",
    "99999999.99999999",
    "1.00",
    "1.01",
    "0.99",
    "1.05",
    "1.02",
]
ERROR_MESSAGES = [
    None,
    "",
    ":",
    "Request timeout",
    "request timeout ",
    "HTTP 503: a",
    "HTTP 503: b: c",
    "a\nb: c",
]

EDGE_CASE_JSON_VALUES = [
    *[
        '"0.79"',
        '" +7.9E-1\\t"',
        '".5"',
        '"5."',
        "true",
        "false",
        "0",
        "-1",
        "4e-9",
        "5e-9",
        "0.876543215",
    ],
    *[
        "99999999.999999994",
        "99999999.999999996",
        "100000000",
        "-3.5e40",
        '"NaN"',
        '"-Infinity"',
        '"-nan"',
    ],
    *[
        "null",
        '""',
        '"1,25"',
        '"1d"',
        '"0x1p3"',
        '"true"',
        '"null"',
        '"1 2"',
        "[1]",
        '{"a":1,"a":2}',
    ],
]
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        " ",
        "<html>",
        "null",
        "7",
        '"busy"',
        "[]",
        '[{"result":"success"}]',
        "{}",
        "{'result':1}",
    ],
    '{"result":"success","conversion_rates":{"EUR":0.9',
    '{"result":"success","conversion_rates":{"EUR":0.9}} trailing',
    '{"result":"success","conversion_rates":{"EUR":0.9}},{"a":1}',
    '{"result":"success","conversion_rates":{"EUR":0.9}}]}',
    ' {\n "result" : "succ\\u0065ss",\n "conversion_rates" : {"\\u0045UR": 0.9, "CHF": "n/a"}\n}\n',
    '{"result":"error","result":"success","conversion_rates":{"EUR":null,"EUR":0.91,"CNY":"7","CNY":7.1}}',
    '{"result":"success","conversion_rates":{"EUR":0.9,"EUR":"x"}}',
    '{"result":"success","conversion_rates":5,"conversion_rates":{"GBP":0.8}}',
    '{"result":"success","conversion_rates":{"eur":0.9,"~EUR":1,"":2},"note":"a\\":\\"b\\\\","~":"~"}',
    '{"result":"success","conversion_rates":"{\\"EUR\\":0.9}"}',
    '{"Result":"success","conversion_rates":{"EUR":0.9},"old":{"result":"success"}}',
    *[
        f'{{"result":"success","conversion_rates":{v}}}'
        for v in ("null", "5", "true", '"5"', '"null"', "[]", "{}")
    ],
    *[
        f'{{"result":"error","error-type":{v}}}'
        for v in ("null", '""', '"null"', '"квота"', "17", '["a"]')
    ],
    *['{"result":"success"}', '{"result":"SUCCESS"}', '{"result":null}'],
]
EDGE_CASE_CAPTURE_FIELDS = [
    *[{"poll_id": v} for v in (None, "7", 7.5, 2**63, True)],
    *[{"http_status": v} for v in ("200", 2**31, "", [200], None)],
    *[{"probe_ok": v} for v in ("true", 1, None)],
    *[
        {"requested_at": v}
        for v in (
            "2024-02-30T00:00:00",
            "2024-01-01T00:00:00Z",
            "2024-01-01",
            1704067200,
        )
    ],
    *[
        {"completed_at": v}
        for v in (None, "2024-03-10T02:30:00.5", "2024-01-01T24:00:00")
    ],
    *[
        {"lander": {"poll_id": "x"}},
        {"POLL_ID": "x"},
        {"http_reason": "  spaced "},
        {"failure_detail": 12},
    ],
]
EDGE_CASE_LOG_LINES = [
    *[
        "",
        "\tcontinued - here",
        "2024-01-05 12:00:00",
        " 2024-01-05 12:00:00 - c - INFO - indented",
    ],
    "2024-02-30 12:00:00 - c - ERROR - API health check failed: impossible day",
    "2024-01-05 12:00:00 - two words - INFO - API health check passed",
    "2024-01-05 12:00:00 - c - info - API health check passed",
    "2024-01-05 12:00:00 - - - CRITICAL - ",
    "2024-03-10 02:30:00 - c - DEBUG - a - b - API health check failed",
]


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in schemas.TABLE_SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    requests, responses = _generate_history(rng)
    staged_requests = _generate_staged_requests(rng, requests)
    polls = _generate_polls(rng)
    events = [
        (
            n // 2,
            _maybe_null(rng, _generate_timestamp(rng)),
            _maybe_null(rng, rng.uniform(-5, 500)),
        )
        for n in range(120)
    ]
    deletes = [
        (row[0], None)
        for row in requests
        if row[1] and row[1].day == 12 or rng.random() < 0.05
    ]
    rows_by_table = {
        "requests": requests,
        "responses": responses,
        "staged_requests": staged_requests,
        "staged_rates": _generate_staged_rates(
            rng, requests, responses, staged_requests
        ),
        "polls": polls + [polls[0]] * 80 + rng.sample(polls, 20),
        "landed_lines": _generate_landed_lines(polls),
        "log_lines": _generate_log_lines(rng),
        "events": events + [events[0]] * 60 + [(-1, datetime(1969, 12, 31, 23), 1.0)],
        "request_deletes": deletes
        + deletes[:5]
        + [(None, SKEWED_TIMESTAMP), (10**9, None)],
        "currencies": [
            (code, None, 2) for code in (*TARGET_CURRENCIES, "USD", "CHF", "XXX")
        ],
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _maybe_null(
    rng: random.Random, value: object, null_probability: float = 0.04
) -> object:
    return None if rng.random() < null_probability else value


def _generate_timestamp(rng: random.Random) -> datetime:
    random_value = rng.random()
    if random_value < 0.25:
        return SKEWED_TIMESTAMP
    if random_value < 0.45:
        return rng.choice([SKEWED_TIMESTAMP, *BOUNDARY_TIMESTAMPS]) + rng.choice(
            [-1, 1]
        ) * rng.choice(BOUNDARY_OFFSETS)
    return (
        FIRST_DAY
        + timedelta(days=rng.randrange(NUM_DAYS), hours=rng.choice([0, 9, 23]))
        + rng.choice(BOUNDARY_OFFSETS)
    )


def _generate_history(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    requests, responses, next_id = [], [], -20
    for _ in range(700):
        request_ts = _generate_timestamp(rng)
        status = rng.choices(
            ["success", "error", "SUCCESS", "success "], [65, 31, 2, 2]
        )[0]
        next_id += rng.choice([2, 2, 9])
        if rng.random() < 0.9:
            requests.append(
                (
                    next_id - 1,
                    _maybe_null(rng, request_ts - rng.choice(BOUNDARY_OFFSETS[:8])),
                    "manual",
                    "pending",
                    None,
                )
            )
        message = rng.choice(ERROR_MESSAGES) if status == "error" else None
        requests.append(
            (
                next_id,
                _maybe_null(rng, request_ts, 0.02),
                "currency_rates",
                status,
                message,
            )
        )
        if rng.random() < (0.93 if status == "success" else 0.1):
            for code in [
                code for code in [*BASELINE_RATES, "EUR", "EUR"] if rng.random() < 0.85
            ]:
                response_ts = request_ts + (
                    rng.choice(BOUNDARY_OFFSETS) if rng.random() < 0.3 else timedelta()
                )
                request_id = rng.choices([next_id, None, 10**9], [96, 2, 2])[0]
                response_ts = _maybe_null(
                    rng, response_ts, 0.02 if code in ("eur", "CAD") else 0
                )
                responses.append(
                    (
                        request_id,
                        code,
                        _generate_rate(rng, code, request_ts),
                        response_ts,
                    )
                )
    skewed_request_id = next(
        row[0] for row in requests if row[1] == SKEWED_TIMESTAMP and row[3] == "success"
    )
    responses += [
        (
            skewed_request_id,
            "EUR",
            _generate_rate(rng, "EUR", SKEWED_TIMESTAMP),
            SKEWED_TIMESTAMP,
        )
        for _ in range(800)
    ]
    ids = rng.sample(range(-50, 3 * len(responses)), len(responses))
    return requests, [(row_id, *row) for row_id, row in zip(ids, responses)]


def _generate_rate(rng: random.Random, code: str, timestamp: datetime) -> Decimal:
    """Generate a rate driven by one of three daily factors. Some currencies have bad ticks or a constant rate."""
    if code == "USD":
        return Decimal(1)
    if code == "eur" or code in ("EUR", "RUB") and rng.random() < 0.02:
        return Decimal(rng.choice(EDGE_CASE_RATES))
    factor = random.Random(
        timestamp.toordinal() * 3 + list(BASELINE_RATES).index(code) % 3
    ).gauss(0, 0.02)
    level_shift = 0.4 if code == "JPY" and timestamp > SKEWED_TIMESTAMP else 0
    return Decimal(
        f"{BASELINE_RATES[code] * math.exp(factor + level_shift + rng.choice([0, 0, 0.004, -0.007])):.8f}"
    )


def _generate_staged_requests(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    types = ["currency_rates"] * 12 + [None, "", "😀" * 50, "x" * 51]
    statuses = ["success"] * 12 + [None, "", "error", "é" * 20, "success" + " " * 14]
    ids = [*range(20_000, 20_110), None, None, *[row[0] for row in requests[:8]]]
    return [
        (
            row_id,
            rng.choice(ids),
            _maybe_null(rng, _generate_timestamp(rng)),
            *map(rng.choice, (types, statuses, ERROR_MESSAGES)),
        )
        for row_id in range(200)
    ]


def _generate_staged_rates(
    rng: random.Random,
    requests: list[tuple],
    responses: list[tuple],
    staged_requests: list[tuple],
) -> list[tuple]:
    request_ids = (
        [row[1] for row in staged_requests]
        + [row[0] for row in requests[:60]]
        + [None] * 20
        + [10**9]
    )
    codes = [*TARGET_CURRENCIES, "NEW", "😀😀😀", "", "eur"] * 6 + [None, "EURO"]
    edge_case_rates = [
        None,
        math.nan,
        -math.inf,
        1e8,
        99999999.999999996,
        99999999.99999999,
        0.123456785,
        -0.000000005,
        0.0,
    ]
    rows = []
    for row_id in range(500):
        response_id = rng.choices(
            [10**6 + row_id, None, 10**6, responses[0][0]], [97, 1, 1, 1]
        )[0]
        rate = (
            rng.choice(edge_case_rates) if rng.random() < 0.1 else rng.uniform(0.5, 200)
        )
        timestamp = _maybe_null(
            rng, _generate_timestamp(rng) + timedelta(days=rng.choice([0, 0, 3])), 0.01
        )
        rows.append(
            (
                row_id,
                response_id,
                rng.choice(request_ids),
                rng.choice(codes),
                rate,
                timestamp,
            )
        )
    return rows


def _generate_polls(rng: random.Random) -> list[tuple]:
    def build_body(**overrides: str) -> str:
        values = {
            code: f"{BASELINE_RATES[code] * rng.uniform(0.97, 1.03):.6f}"
            for code in (*TARGET_CURRENCIES, "CHF")
        } | overrides
        rates_json = ",".join(
            f'"{code}":{value}' for code, value in values.items() if value
        )
        return f'{{"result":"success","issued":{rng.choice(["1", "[]", "false"])},"conversion_rates":{{{rates_json}}}}}'

    bodies = (
        [build_body() for _ in range(40)]
        + EDGE_CASE_BODIES
        + [build_body() + "x", build_body()[:-1] + ',"conversion_rates":1}']
    )
    for value in EDGE_CASE_JSON_VALUES:
        bodies += [
            build_body(JPY=value),
            build_body(GBP="", RUB=value, AUD=""),
            build_body(CNY=value),
        ]
    responses = [(None, None, 200, "OK", body) for body in bodies]
    responses += [
        (None, None, status, _maybe_null(rng, "Why", 0.5), build_body())
        for status in (None, 204, 401, 403, 429, 500)
    ]
    for failure_kind in (
        "no_api_key",
        "timeout",
        "connection",
        "request",
        "value",
        "tls",
        "",
    ):
        responses += [
            (failure_kind, None, None, None, None),
            (failure_kind, "two\nlines {}", 200, "OK", build_body()),
        ]
    polls = []
    for poll_id, response in zip(
        rng.sample(range(-5, 1000), len(responses)), responses
    ):
        completed_at = _generate_timestamp(rng)
        probe_ok = rng.choices([True, None, False], [8, 1, 1])[0]
        polls.append(
            (
                poll_id,
                completed_at - rng.choice(BOUNDARY_OFFSETS),
                completed_at,
                *response,
                probe_ok,
            )
        )
    return polls


def _generate_landed_lines(polls: list[tuple]) -> list[tuple]:
    column_names = [column.split()[0] for column in schemas.POLLS_SCHEMA.split(", ")]
    captures = [dict(zip(column_names, poll)) for poll in polls]
    captures += [captures[0] | overrides for overrides in EDGE_CASE_CAPTURE_FIELDS]
    lines = [json.dumps(capture, default=datetime.isoformat) for capture in captures]
    lines += [
        "",
        "   ",
        "\t",
        "# note",
        "null",
        "{}",
        f"[{lines[0]}]",
        lines[0][:-9],
        lines[0] * 2,
        lines[0],
    ]
    return [(i % 3, i // 3 + 1, line) for i, line in enumerate(lines)]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    messages = [
        "INFO - API health check passed",
        "ERROR - API health check failed: down",
        "INFO - Kept 6 quotes",
    ]
    rows = []
    for file_id, num_lines in enumerate([300, 40, 40, 3, 1]):
        for line_no in sorted(rng.sample(range(1, 2 * num_lines + 1), num_lines)):
            header = f"{_generate_timestamp(rng):%Y-%m-%d %H:%M:%S} - collector - {rng.choice(messages)}"
            rows.append(
                (
                    file_id,
                    line_no,
                    rng.choice(EDGE_CASE_LOG_LINES) if rng.random() < 0.4 else header,
                )
            )
    return rows + rng.sample(rows, 30) + [(9, 1, "starts within a record")]
