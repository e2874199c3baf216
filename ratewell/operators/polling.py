"""Trade-off between quote volume and rate error at longer polling intervals."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.functions.numbers import to_units
from ratewell.operators.history import row_date, quote_struct, quotes
from ratewell.operators.sequence import SlicedSequence, running_sum
from ratewell.sources.scratch import checkpoint

INTERVALS_MINUTES = (5, 15, 60, 360, 1440)
_KEYS = ["currency_code", "interval_minutes"]
_SLOT_KEYS = [*_KEYS, "date", "slot"]


def poll_interval_tradeoff(
    requests: DataFrame,
    responses: DataFrame,
    intervals_minutes: Sequence[int] = INTERVALS_MINUTES,
) -> DataFrame:
    """Downsample to each slot's first quote and report retained quotes and percent error per currency and interval.

    Slots start at midnight. Equal rates are pre-aggregated before the rows are exploded by interval. The exact
    95th percentile is computed from a cumulative count over the distinct errors, which avoids a single-task sort.
    """
    if not intervals_minutes or min(intervals_minutes) < 1:
        raise ValueError("Intervals are positive numbers of minutes.")
    step = math.gcd(*intervals_minutes)
    minute = F.expr(
        f"(60 * hour(timestamp) + minute(timestamp)) DIV {step} * {step}"
    ).alias("minute")
    rates = checkpoint(
        quotes(requests, responses)
        .groupBy("currency_code", row_date(), minute, "rate")
        .agg(F.count("*").alias("quotes"), F.min(quote_struct()).alias("first"))
        .withColumn(
            "interval_minutes", F.explode(F.lit(sorted(set(intervals_minutes))))
        )
        .withColumn("slot", F.expr("minute DIV interval_minutes"))
        .groupBy(*_SLOT_KEYS, "rate")
        .agg(F.sum("quotes").alias("quotes"), F.min("first").alias("first"))
    )
    actual = to_units(F.col("rate"))
    sampled = to_units(F.col("kept_rate"))
    errors = checkpoint(
        rates.join(
            rates.groupBy(_SLOT_KEYS).agg(F.min("first")["rate"].alias("kept_rate")),
            _SLOT_KEYS,
        )
        .groupBy(*_KEYS, (100 * F.abs(sampled - actual) / actual).alias("error"))
        .agg(
            F.sum("quotes").alias("quotes"), F.count_if(sampled == actual).alias("kept")
        )
    )
    totals = errors.groupBy(_KEYS).agg(
        F.sum("quotes").alias("quote_count"),
        F.sum("kept").alias("kept_count"),
        (F.sum(F.col("error") * F.col("quotes")) / F.sum("quotes")).alias(
            "mean_error_percent"
        ),
    )
    return (
        SlicedSequence.of(errors, ["error"], _KEYS)
        .with_running(up_to=running_sum(F.col("quotes")))
        .join(totals, _KEYS)
        .filter("100 * up_to >= 95 * quote_count")
        .groupBy(_KEYS)
        .agg(
            *[F.max(name).alias(name) for name in totals.columns[len(_KEYS) :]],
            F.min("error").alias("p95_error_percent"),
            F.max("error").alias("max_error_percent"),
        )
    )
