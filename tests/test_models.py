"""Model tests using reference implementations, synthetic data with known structure, and holdout accuracy."""

import math
from datetime import date, timedelta
from decimal import Decimal
from functools import cache
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest
from ratewell.models import factors, volatility
from ratewell.settings import TARGET_CURRENCIES
from ratewell.sources.tables import read_table
from tests.support import at, collect_rows, table


def create_closes_df(spark, log_closes_by_code):
    rows = [
        (
            code,
            date(2024, 1, 1) + timedelta(days=day),
            Decimal(f"{math.exp(log_close):.8f}"),
        )
        for code, log_closes in log_closes_by_code.items()
        for day, log_close in enumerate(log_closes)
    ]
    return spark.createDataFrame(
        rows, "currency_code string, date date, close decimal(16,8)"
    )


def reference_segmentation(closes_by_day):
    days = list(closes_by_day)
    log_closes = np.log([float(close) for close in closes_by_day.values()])

    @cache
    def find_optimal_segments(start):
        if start == len(log_closes):
            return 0.0, 0, ()
        candidates = []
        for end in range(start + 1, len(log_closes) + 1):
            cost, count, ends = find_optimal_segments(end)
            candidates.append(
                (
                    cost + 0.01 + log_closes[start:end].var() * (end - start),
                    count + 1,
                    (end, *ends),
                )
            )
        return min(
            candidates, key=lambda candidate: (round(candidate[0], 11), *candidate[1:])
        )

    for start, end in pairwise((0, *find_optimal_segments(0)[2])):
        yield days[start], days[end - 1], end - start, math.exp(
            log_closes[start:end].mean()
        )


@pytest.mark.parametrize(("days", "components"), [(7, set()), (8, {1})])
def test_factors_require_seven_returns_and_nonzero_variance(spark, days, components):
    closes_df = create_closes_df(
        spark,
        {code: [0.1 * (day % 3) for day in range(days)] for code in TARGET_CURRENCIES},
    )
    assert {
        row[0] for row in collect_rows(factors.return_factors(closes_df))
    } == components


def reference_garch(returns, alpha, beta):
    long_run_variance = variance = fmean(r * r for r in returns)
    losses = []
    for r in returns:
        losses.append(r * r / variance + math.log(variance))
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
        )
    return fmean(losses), math.sqrt(variance), long_run_variance


def test_regimes_detect_simulated_high_volatility(spark):
    rng = np.random.default_rng(4)
    days = np.arange(140)
    is_turbulent = (days // 35) % 2 == 1
    volatility_scale = np.where(days % 7 >= 5, 0, np.where(is_turbulent, 3, 1))
    log_closes = {
        f"C{n}": np.cumsum(rng.normal(0, 0.001 * (n + 1) * volatility_scale))
        for n in range(12)
    }
    log_closes["C0"][10:] += 2
    regimes = sorted(
        collect_rows(volatility.volatility_regimes(create_closes_df(spark, log_closes)))
    )
    assert len(regimes) == len(days)
    assert (
        fmean(
            (row[1] == "turbulent") == expected
            for row, expected in zip(regimes, is_turbulent)
        )
        > 0.93
    )
    assert regimes[10][1] == "calm"


def test_constant_rates_are_classified_as_calm(spark):
    regimes_df = volatility.volatility_regimes(
        create_closes_df(spark, {"EUR": [0.0] * 5})
    )
    assert [row[1:] for row in collect_rows(regimes_df)] == [("calm", 0.0, None, 0)] * 5


def forecast_error_ratio(rows):
    model_error = sum(
        abs(math.log(predicted / float(actual))) for *_, actual, predicted in rows
    )
    return model_error / sum(
        abs(math.log(previous / actual)) for *_, previous, actual, _ in rows
    )


def test_slow_regime_fit_runs_to_convergence(monkeypatch):
    observations = np.random.default_rng(0).normal(size=60)
    iterations = []
    forward_backward = volatility._forward_backward
    monkeypatch.setattr(
        volatility,
        "_forward_backward",
        lambda *args: iterations.append(forward_backward(*args)) or iterations[-1],
    )
    volatility._turbulent_probability(observations)
    assert len(iterations) > 10 and np.allclose(
        iterations[-1][0], iterations[-2][0], atol=1e-4
    )
