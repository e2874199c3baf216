"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from ratewell import schemas
from ratewell.sources.captures import POLL_COLUMNS
from ratewell.sources.store import Store, Table

START = datetime(2024, 1, 1)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.TABLE_SCHEMAS[name])


def request(
    row_id: int,
    time: datetime | None,
    status: str = "success",
    message: str | None = None,
) -> tuple:
    return row_id, time, "currency_rates", status, message


def response(
    row_id: int,
    request_id: int | None,
    currency_code: str,
    rate: str,
    time: datetime | None,
) -> tuple:
    return row_id, request_id, currency_code, Decimal(rate), time


def make_rates_body(**rates: object) -> str:
    return json.dumps({"result": "success", "conversion_rates": rates})


def poll(poll_id: int, time: datetime = START, **changed: object) -> tuple:
    """Build a row for a successful poll completed at ``time``, with column overrides from ``changed``."""
    defaults = {
        "poll_id": poll_id,
        "requested_at": time - timedelta(seconds=1),
        "completed_at": time,
    }
    defaults |= {
        "http_status": 200,
        "http_reason": "OK",
        "body": make_rates_body(EUR=0.9, GBP=0.8),
        "probe_ok": True,
    }
    return tuple((defaults | changed).get(name) for name in POLL_COLUMNS)


def make_capture_line(*args: object, **changed: object) -> str:
    """Serialize a :func:`poll` row as a JSON line for a capture file."""
    return json.dumps(
        dict(zip(POLL_COLUMNS, poll(*args, **changed))), default=datetime.isoformat
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(method: str, call: int = 1) -> Iterator[None]:
    """Fail the nth call (``call``) to a store method before it has any effect, and assert that the job fails."""
    original_method = getattr(Store, method)
    call_counter = count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original_method(*args, **kwargs)

    with mock.patch.object(Store, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def read_stored_rows(spark: SparkSession, path: str, *tables: Table) -> list[Counter]:
    """Return the published rows of each table as a multiset."""
    store = Store(spark, path)
    return [Counter(collect_rows(store.read(store_table))) for store_table in tables]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance and other values exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected) :] or expected[len(actual) :])[:3]}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        v.normalize() + 0 if isinstance(v, Decimal) else v
        for v in row
        if not isinstance(v, float)
    ]
    return repr(exact_values), [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
