"""Predict the probability that a fetch fails, for scheduling polls and retries.

A logistic regression adjusts the baseline hour-of-day error rate for month ends and ongoing incidents.
Requests are first aggregated per poll interval (slot), so the training set size depends only on the time
range. A request's features use only intervals that ended before its own, which avoids target leakage.
"""

from datetime import date, datetime, time

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.functions.times import timestamp_literal, slot_number, slot_start
from ratewell.operators.history import completed_requests
from ratewell.settings import POLL_INTERVAL
from ratewell.sources.scratch import broadcast_if_small, checkpoint

# Lookback window sizes, in poll intervals.
_LOOKBACK_SLOTS = (1, 3, 12)
_MONTH_END_DAYS = 3
# Ridge penalty as an equivalent number of requests. Keeps predictions near the hourly baseline when history is short.
_PENALTY = 200.0
_MIN_ERROR_RATE = 1e-9


def predict_request_failure(requests: DataFrame, test_from: date) -> DataFrame:
    """Train on completed requests before ``test_from`` and predict the failure probability of the remaining ones."""
    cutoff = timestamp_literal(datetime.combine(test_from, time()))
    outcomes = completed_requests(requests).withColumn(
        "slot", slot_number(F.col("timestamp"), POLL_INTERVAL)
    )
    slots = checkpoint(_slot_history(outcomes))
    probability = _fit_failure_model(slots.filter(F.col("start") < cutoff))
    test_slots = slots.filter((F.col("start") >= cutoff) & probability.isNotNull())
    scored = test_slots.select(
        "slot", probability.cast("double").alias("failure_probability")
    )
    return (
        outcomes.filter(F.col("timestamp") >= cutoff)
        .join(broadcast_if_small(scored), "slot")
        .selectExpr("id AS request_id", "timestamp", "failed", "failure_probability")
    )


def _slot_history(outcomes: DataFrame) -> DataFrame:
    """Count ``tries`` and ``errors`` for each non-empty slot and for each lookback window preceding it."""

    def sum_counts(suffix: str, condition: Column) -> list[Column]:
        return [
            F.sum(F.when(condition, F.col(c)).otherwise(0)).alias(c + suffix)
            for c in ("tries", "errors")
        ]

    age = F.col("age")
    lookback_totals = [
        total
        for span in _LOOKBACK_SLOTS
        for total in sum_counts(f"_{span}", age.between(1, span))
    ]
    return (
        outcomes.groupBy("slot")
        .agg(F.count("*").alias("tries"), F.count_if("failed").alias("errors"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(_LOOKBACK_SLOTS)))))
        .groupBy((F.col("slot") + age).alias("slot"))
        .agg(*sum_counts("", age == 0), *lookback_totals)
        .filter(F.col("tries") > 0)
        .withColumn("start", slot_start(F.col("slot"), POLL_INTERVAL))
    )


def _fit_failure_model(training: DataFrame) -> Column:
    """Return the fitted probability as an expression over :func:`_slot_history`, or null if ``training`` is empty."""
    # Safe to collect: at most 24 rows.
    hourly = (
        training.groupBy(F.hour("start")).agg(F.sum("tries"), F.sum("errors")).collect()
    )
    if not hourly:
        return F.lit(None)
    baseline = F.lit(_smoothed_hourly_error_rates(*np.array(hourly).T))[F.hour("start")]
    if all(errors in (0, attempts) for _, attempts, errors in hourly):
        return baseline

    baseline = F.least(
        F.greatest(baseline, F.lit(_MIN_ERROR_RATE)), F.lit(1 - _MIN_ERROR_RATE)
    )
    day = F.to_date("start")
    features = {
        "month_end": (F.datediff(F.last_day(day), day) < _MONTH_END_DAYS).cast("double")
    }
    for span in _LOOKBACK_SLOTS:
        attempts, errors = F.col(f"tries_{span}"), F.col(f"errors_{span}")
        features[f"excess_{span}"] = (errors - attempts * baseline) / (attempts + 2)
    offset = F.log(baseline / (1 - baseline))
    examples = training.withColumns(
        {**features, "offset": offset, "label": F.col("errors") / F.col("tries")}
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="tries",
        offsetCol="offset",
        regParam=_PENALTY / sum(attempts for _, attempts, _ in hourly),
        tol=1e-3,
    ).fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            examples
        )
    )
    score = sum(
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features.values())
    )
    return 1 / (1 + F.exp(-(offset + model.intercept + score)))


def _smoothed_hourly_error_rates(
    hours: np.ndarray, attempts: np.ndarray, errors: np.ndarray
) -> list[float]:
    """Return the error rate for each of the 24 hours, with empirical Bayes shrinkage towards the overall rate."""
    rates = errors / attempts
    overall_rate = errors.sum() / attempts.sum()
    noise_var = np.average(rates * (1 - rates), weights=attempts) / attempts
    signal_var = max(
        np.average((rates - overall_rate) ** 2 - noise_var, weights=attempts), 0.0
    )
    reliability = np.divide(
        signal_var, signal_var + noise_var, out=np.ones(len(hours)), where=noise_var > 0
    )
    smoothed_rates = np.full(24, overall_rate)
    smoothed_rates[hours] = reliability * rates + (1 - reliability) * overall_rate
    return smoothed_rates.tolist()
