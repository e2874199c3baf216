"""Plain Python helpers that load the rate history for brute-force reference implementations."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def quotes(data_dir: str) -> dict[str, list[dict]]:
    """Return the valid quotes for each currency, sorted by timestamp and ID."""
    successful_request_ids = {
        row["id"] for row in read(data_dir, "requests") if row["status"] == "success"
    }
    quotes_by_currency = defaultdict(list)
    for row in read(data_dir, "responses"):
        if (
            row["request_id"] in successful_request_ids
            and row["timestamp"]
            and row["rate"] > 0
        ):
            quotes_by_currency[row["currency_code"]].append(row)
    return {
        code: sorted(rows, key=lambda row: (row["timestamp"], row["id"]))
        for code, rows in quotes_by_currency.items()
    }


def closes(data_dir: str) -> dict[str, dict[date, Decimal]]:
    return {
        code: {q["timestamp"].date(): q["rate"] for q in rows}
        for code, rows in quotes(data_dir).items()
    }


def returns(data_dir: str) -> dict[str, dict[date, float]]:
    return {
        code: {
            day: math.log(close / prev_close)
            for (_, prev_close), (day, close) in pairwise(daily_closes.items())
        }
        for code, daily_closes in closes(data_dir).items()
    }
