"""Test the standard reports, including row order, on a dataset small enough to verify by hand."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ratewell.functions.numbers import exact_stddev, exact_mean
from ratewell.operators import rate_reports, request_reports
from ratewell.session import session_options
from tests.support import at, request, response, collect_rows, table

D = Decimal
MORNING = at(hours=10)
MIDNIGHT = at(days=1)
NEXT_MORNING = at(days=1, hours=10)


@pytest.fixture(scope="module")
def requests(spark):
    return table(
        spark,
        "requests",
        [
            request(1, MORNING, "pending"),
            request(2, at(hours=10, seconds=1)),
            request(3, at(days=1, seconds=-2), "pending"),
            request(4, at(days=1, seconds=-1)),
            request(5, NEXT_MORNING, "pending"),
            request(6, at(days=1, hours=10, seconds=1), "error", "Rate limit exceeded"),
            request(7, at(5, days=1, hours=10), "pending"),
            request(8, at(5, days=1, hours=10, seconds=1)),
            request(9, at(days=1, hours=11), "pending"),
            request(10, at(days=1, hours=11, seconds=1)),
        ],
    )


@pytest.fixture(scope="module")
def history(spark, requests):
    responses = [
        response(1, 2, "EUR", "0.90", MORNING),
        response(2, 2, "GBP", "0.80", MORNING),
        response(3, 2, "JPY", "150", MORNING),
        response(4, 4, "EUR", "0.92", MIDNIGHT),
        response(5, 4, "GBP", "0.78", MIDNIGHT),
        response(6, 6, "JPY", "999", NEXT_MORNING),
        response(7, 8, "EUR", "0.95", at(6, days=1, hours=10)),
        response(8, 8, "AUD", "1.5", at(6, days=1, hours=10)),
    ]
    return requests, table(spark, "responses", responses)


def test_latest_rates_ignore_failed_requests(history):
    latest = [row[:2] for row in collect_rows(rate_reports.latest_rates(*history))]
    assert latest == [
        ("AUD", D("1.5")),
        ("EUR", D("0.95")),
        ("GBP", D("0.78")),
        ("JPY", 150),
    ]


def test_daily_trends_group_by_response_date(history):
    rows = collect_rows(rate_reports.daily_rate_trends(*history))
    assert [f"{row[0]} {row[1].day}" for row in rows] == [
        "AUD 2",
        "EUR 2",
        "EUR 1",
        "GBP 2",
        "GBP 1",
        "JPY 1",
    ]
    assert rows[1][2:] == (D("0.935"), D("0.92"), D("0.95"), 2)


def test_legacy_comparison_skips_the_first_currency(history):
    rows = collect_rows(rate_reports.rate_comparison(*history))
    assert rows == [
        ("EUR", D("0.95"), D("0.95"), 0),
        ("GBP", D("0.78"), D("0.78"), 0),
        ("JPY", 150, 150, 0),
    ]


def test_rate_change_sorts_largest_change_first(history):
    rows = collect_rows(rate_reports.rate_change(*history))
    assert rows == [
        ("EUR", D("0.95"), D("0.92"), D("3.2609")),
        ("GBP", D("0.78"), D("0.80"), D("-2.5")),
    ]


def test_volatility_sorts_single_rate_currencies_last(history):
    assert [
        row[:4] for row in collect_rows(rate_reports.currency_volatility(*history))
    ] == [
        ("GBP", 2, D("0.79"), D("0.014142")),
        ("EUR", 3, D("0.923333"), D("0.025166")),
        ("AUD", 1, D("1.5"), None),
        ("JPY", 1, 150, None),
    ]


def test_history_sorts_newest_first_then_by_currency_code(history):
    rows = collect_rows(request_reports.request_rate_history(*history))
    assert [(row[0], row[4]) for row in rows[:5]] == [
        (10, None),
        (9, None),
        (8, "AUD"),
        (8, "EUR"),
        (7, None),
    ]
    brief_rows = collect_rows(request_reports.request_rate_history_brief(*history))
    assert [row[0] for row in brief_rows] == [row[0] for row in rows] and len(
        rows
    ) == 14


def test_summary_preserves_insertion_order_and_coverage_sorts_currencies(history):
    summary = collect_rows(request_reports.request_summary(*history))
    coverage = collect_rows(request_reports.currency_coverage(*history))
    assert (
        [row[0] for row in summary]
        == [row[0] for row in coverage]
        == list(range(10, 0, -1))
    )
    assert (summary[0][3:], summary[2][3:]) == (
        (0, None),
        (2, "EUR: 0.95000000, AUD: 1.50000000"),
    )
    assert (coverage[0][2:], coverage[2][2:]) == ((0, [None]), (2, ["AUD", "EUR"]))


def test_history_limit_is_configurable(history, requests):
    assert [
        row[0]
        for row in collect_rows(
            request_reports.recent_request_history(*history, limit=3)
        )
    ] == [10, 9, 8]
    assert collect_rows(request_reports.status_counts(requests)) == [(4, 1)]
    assert collect_rows(request_reports.status_counts(requests, limit=4)) == [(2, 0)]


def test_pending_rows_count_unless_excluded(requests):
    assert collect_rows(request_reports.daily_success_rate(requests)) == [
        (date(2024, 1, 2), 6, 2, 1, D("33.33")),
        (date(2024, 1, 1), 4, 2, 0, 50),
    ]
    without_pending_df = request_reports.daily_success_rate(
        requests, include_pending=False
    )
    assert [row[4] for row in collect_rows(without_pending_df)] == [D("66.67"), 100]


def test_hourly_distribution(requests):
    assert collect_rows(request_reports.hourly_distribution(requests)) == [
        (10, 6, 2, 1),
        (11, 2, 1, 0),
        (23, 2, 1, 0),
    ]


def test_recent_activity_lower_bound_is_inclusive(requests):
    rows = collect_rows(
        request_reports.recent_activity(requests, at(days=2, seconds=-1))
    )
    assert rows == [
        ("Last 24 hours", 7, 3, 1, D("42.86")),
        ("Last 7 days", 10, 4, 1, 40),
    ]
    assert [
        row[1:] for row in collect_rows(request_reports.recent_activity(requests))
    ] == [(0, 0, 0, None)] * 2


def test_percentages_avoid_double_rounding(spark):
    requests = table(
        spark,
        "requests",
        [request(n, at(), "success" if n < 5 else "error") for n in range(11)],
    )
    assert collect_rows(request_reports.recent_activity(requests, at()))[0][4] == D(
        "45.45"
    )


def test_null_timestamps_sort_as_newest_and_ids_break_ties(spark):
    requests = table(
        spark, "requests", [request(1, None), request(2, at()), request(3, at())]
    )
    rates = [
        (1, "EUR", "1", None),
        (2, "EUR", "2", at()),
        (3, "GBP", "0", at()),
        (4, "GBP", "4", at()),
    ]
    responses = table(
        spark, "responses", [response(n, 1, *fields) for n, *fields in rates]
    )
    assert collect_rows(rate_reports.rate_change(requests, responses)) == [
        ("EUR", 1, 2, -50),
        ("GBP", 4, 0, None),
    ]
    assert [
        row[0]
        for row in collect_rows(request_reports.request_summary(requests, responses))
    ] == [1, 3, 2]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_small_rates_are_formatted_without_scientific_notation(spark, ansi):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        responses = table(
            spark, "responses", [response(1, 1, "EUR", "0.00000001", at())]
        )
        summary_df = request_reports.request_summary_brief(
            table(spark, "requests", [request(1, at())]), responses
        )
        assert collect_rows(summary_df) == [(1, 1, "EUR: 0.00000001")]


def test_exact_mean_avoids_double_rounding_for_large_groups(spark):
    count = 2 * 10**12 + 1
    totals = [
        D("1"),
        D("1.00000001"),
        D("-1"),
        D("-1.00000001"),
        D("99999999.99999999") * count,
    ]
    totals_df = spark.createDataFrame(
        [(total,) for total in totals], "total decimal(30,8)"
    )
    means_df = totals_df.select(
        exact_mean(F.col("total"), F.lit(count), "decimal(20,12)")
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        assert collect_rows(means_df) == [
            ((total / count).quantize(D("1e-12")),) for total in totals
        ]


def test_stddev_rounds_half_up(spark):
    min_rates = ["1.3", "0.7", "-2.5", "151.2", "99999999.999998"]
    stddev_by_step = {"0.0000005": D("0.000001"), "0.00000049": 0}
    groups = {
        f"{low}+{step}": [D(low) + n * D(step) for n in range(3)]
        for low in min_rates
        for step in stddev_by_step
    }
    responses = [
        response(0, 1, code, str(rate), at())
        for code, rates in groups.items()
        for rate in rates
    ]
    history = table(spark, "requests", [request(1, at())]), table(
        spark, "responses", responses
    )
    actual = dict(
        collect_rows(
            rate_reports.currency_volatility(*history)[
                "currency_code", "rate_volatility"
            ]
        )
    )
    assert actual == {
        f"{low}+{step}": stddev
        for low in min_rates
        for step, stddev in stddev_by_step.items()
    }


def test_stddev_is_exact_at_any_size_without_python_udfs(spark):
    rng, max_unscaled = random.Random(4), 10**16 - 1
    groups = [
        [(-max_unscaled, 1), (max_unscaled, 1)],
        [(max_unscaled, 10**13)],
        [(max_unscaled, 10**13), (-max_unscaled, 10**13)],
    ]
    for _ in range(100):
        bound, max_weight = 10 ** rng.randint(1, 16) - 1, 10 ** rng.randint(0, 13)
        groups.append(
            [(rng.randint(-bound, bound), rng.randint(1, max_weight)) for _ in range(3)]
        )
        # With one center rate and equal counts a step above and below it, the stddev equals the step: here, a rounding tie.
        center, step = (
            rng.randint(-bound, bound) // 2,
            rng.randint(0, bound // 400) * 100 + 50,
        )
        groups += [
            [(center - step, max_weight), (center, weight), (center + step, max_weight)]
            for weight in (1, 2)
        ]

    def reference_stddev(group):
        count, total, sum_of_squares = (
            sum(unscaled**power * weight for unscaled, weight in group)
            for power in range(3)
        )
        with localcontext(prec=100):
            stddev = (
                D(count * sum_of_squares - total**2) / (count * (count - 1))
            ).sqrt()
            return stddev.scaleb(-8).quantize(D("1e-6"), ROUND_HALF_UP)

    rows = [
        (group_id, D(unscaled).scaleb(-8), weight)
        for group_id, group in enumerate(groups)
        for unscaled, weight in group
    ]
    rates_df = spark.createDataFrame(
        rows, "number int, rate decimal(16,8), copies long"
    )
    result_df = rates_df.groupBy("number").agg(
        exact_stddev(F.col("rate"), F.col("copies"))
    )
    assert dict(collect_rows(result_df)) == dict(
        enumerate(map(reference_stddev, groups))
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
