"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from ratewell.operators.estimates import approx_rate_quantiles
from ratewell.plans import estimates
from tests import brute_force
from tests.support import at, request, response, collect_rows, table


def assert_near_quantiles(quantiles, probabilities, values):
    values = sorted(values)
    assert list(quantiles) == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (probability + 0.005) * len(values)
        assert upper_rank >= (probability - 0.005) * len(values)


def group_rates_by_month(data_dir):
    groups = defaultdict(list)
    for code, quotes in brute_force.quotes(data_dir).items():
        for quote in quotes:
            groups[code, quote["timestamp"].date().replace(day=1)].append(quote["rate"])
    return groups


def test_rate_quantiles(spark, data_dir):
    groups = group_rates_by_month(data_dir)
    rows = collect_rows(estimates.approx_rate_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(rates)) for key, rates in groups.items()
    )
    for row in rows:
        assert_near_quantiles(row[3:], (0.05, 0.5, 0.95), groups[row[:2]])


def test_latency_percentiles(spark, data_dir):
    latencies_by_day = defaultdict(list)
    for poll in {
        poll["poll_id"]: poll for poll in brute_force.read(data_dir, "polls")
    }.values():
        latency = (poll["completed_at"] - poll["requested_at"]) // timedelta(
            microseconds=1
        )
        if latency >= 0:
            latencies_by_day[poll["requested_at"].date()].append(latency)
    rows = collect_rows(estimates.approx_latency_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (day, len(values), max(values)) for day, values in latencies_by_day.items()
    )
    for row in rows:
        assert_near_quantiles(row[3:], (0.5, 0.95, 0.99), latencies_by_day[row[0]])


def test_distinct_quotes(spark, data_dir):
    groups = group_rates_by_month(data_dir)
    for (code, _), rates in list(groups.items()):
        groups[code, None] += rates
    rows = collect_rows(estimates.approx_distinct_quotes(spark, data_dir))
    assert len(rows) == len(groups)
    for code, month, count, estimate in rows:
        exact = len(set(groups[code, month]))
        assert count == len(groups[code, month])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantiles_return_stored_values_beyond_double_precision(spark):
    groups = {
        "EUR": ["90000000.00000001", "90000000.00000002"],
        "GBP": ["0.00000001", "99999999.99999999"],
    }
    responses = [
        response(0, 1, code, rate, at())
        for code, (low, high) in groups.items()
        for rate in (low, high, high)
    ]
    quantiles_df = approx_rate_quantiles(
        table(spark, "requests", [request(1, at())]),
        table(spark, "responses", responses),
    )
    expected = {
        code: tuple(map(Decimal, (low, high, high)))
        for code, (low, high) in groups.items()
    }
    assert {row[0]: row[3:] for row in collect_rows(quantiles_df)} == expected
