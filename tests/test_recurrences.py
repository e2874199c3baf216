"""Test operators that cannot be expressed in SQL against row-by-row reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from ratewell.operators import alerts, outliers
from ratewell.sources.tables import read_history
from tests import awkward_data, brute_force
from tests.support import assert_same_rows, at, request, response, collect_rows


def write_history(output_dir, rates, timestamps=None) -> str:
    timestamps = timestamps or [at(seconds=n) for n in range(len(rates))]
    responses = [
        response(n, 1, "EUR", str(rate), timestamp)
        for n, (rate, timestamp) in enumerate(zip(rates, timestamps))
    ]
    return awkward_data.write(
        output_dir, {"requests": [request(1, at())], "responses": responses}
    )


def reference_ewma(data_dir, half_life=timedelta(hours=1)):
    for code, quotes in brute_force.quotes(data_dir).items():
        total_weight = 0.0
        weighted_sum = 0.0
        last_timestamp = quotes[0]["timestamp"]
        for quote in quotes:
            decay = 0.5 ** ((quote["timestamp"] - last_timestamp) / half_life)
            last_timestamp = quote["timestamp"]
            total_weight = total_weight * decay + 1
            weighted_sum = weighted_sum * decay + float(quote["rate"])
            yield quote["id"], code, last_timestamp, quote[
                "rate"
            ], weighted_sum / total_weight


def reference_alerts(data_dir, threshold=Decimal("0.01")):
    for code, quotes in brute_force.quotes(data_dir).items():
        anchor_rate, alert_number = quotes[0]["rate"], 0
        for quote in quotes:
            if abs(quote["rate"] - anchor_rate) >= anchor_rate * threshold:
                alert_number += 1
                yield quote["id"], code, alert_number, quote["timestamp"], quote[
                    "rate"
                ], anchor_rate
                anchor_rate = quote["rate"]


def reference_sigma_clipping(data_dir):
    groups = defaultdict(list)
    for code, quotes in brute_force.quotes(data_dir).items():
        for quote in quotes:
            groups[code, quote["timestamp"].date()].append(Fraction(quote["rate"]))
    for key, rates in groups.items():
        inliers, previous_inliers = rates, None
        while inliers != previous_inliers:
            previous_inliers, mean = inliers, sum(inliers) / len(inliers)
            variance = sum((rate - mean) ** 2 for rate in inliers) / max(
                len(inliers) - 1, 1
            )
            inliers = [rate for rate in inliers if (rate - mean) ** 2 <= 9 * variance]
        yield *key, len(inliers), len(rates) - len(inliers), float(mean)


@pytest.mark.parametrize(
    "steps", [[1], [-1], [-3, 0, 3], [-40, -1, 1, 40], [0]], ids=str
)
@pytest.mark.parametrize("threshold", ["0.01", "0.003"])
def test_alerts_track_rate_drift_across_slices(spark, tmp_path, steps, threshold):
    rng, unscaled_rates = random.Random(2), [3000]
    while len(unscaled_rates) < 1500:
        unscaled_rates.append(max(1, unscaled_rates[-1] + rng.choice(steps)))
    data_dir = write_history(
        tmp_path, [Decimal(unscaled).scaleb(-8) for unscaled in unscaled_rates]
    )
    result_df = alerts.rate_move_alerts(
        *read_history(spark, data_dir), Decimal(threshold)
    )
    assert_same_rows(
        collect_rows(result_df), reference_alerts(data_dir, Decimal(threshold))
    )


@pytest.mark.parametrize("tail_length", [4, 256])
def test_sigma_clipping_matches_reference_for_any_tail_length(
    spark, tmp_path, tail_length
):
    rng = random.Random(3)
    rates = (
        [f"{rng.gauss(1000, 1):.4f}" for _ in range(400)]
        + [1000 + 3**n for n in range(16)]
        + [1, 900, 990]
    )
    data_dir = write_history(tmp_path, rates)
    result_df = outliers.clipped_daily_rates(
        *read_history(spark, data_dir), tail_length=tail_length
    )
    assert_same_rows(collect_rows(result_df), reference_sigma_clipping(data_dir))
