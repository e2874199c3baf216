"""Detect outlier quotes and compute averages that exclude them.

The data can be heavily skewed toward one currency and date, so no step collects a whole group in one task.
"""

from decimal import Decimal
from functools import reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewell.functions.numbers import UNITS_PER_ONE, to_units
from ratewell.operators.history import row_date, quotes
from ratewell.operators.sequence import SlicedSequence
from ratewell.sources.scratch import broadcast_if_small, checkpoint

_GROUP = ("currency_code", "date")
# Spark applies the window group limit before the shuffle only for ranks up to this threshold.
_MAX_TAIL_LENGTH = 1000
_CLIP_RESULT_SCHEMA = (
    "settled boolean, kept bigint, mean double, lowest bigint, highest bigint"
)


def rate_spikes(
    requests: DataFrame,
    responses: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
    min_quotes: int = 3,
) -> DataFrame:
    """Return quotes whose relative deviation from their currency's exact daily median exceeds ``tolerance``."""
    by_rate = SlicedSequence.of(
        quotes(requests, responses).withColumn("date", row_date()),
        order=["date", "rate", "id", "timestamp"],
        keys=_GROUP,
        like=responses.select(row_date(), "rate", "id"),
    )
    slice_sizes = by_rate.summaries(size=F.count("*"))
    rate, median = F.col("rate"), F.col("median_rate")
    return (
        by_rate.joined(
            slice_sizes.join(
                _exact_medians(by_rate, slice_sizes, min_quotes), list(_GROUP)
            ),
            "inner",
        )
        .filter(~rate.between(median * (1 - tolerance), median * (1 + tolerance)))
        .select(
            F.col("id").alias("response_id"),
            "currency_code",
            "timestamp",
            "rate",
            "median_rate",
            (100 * (rate - median).cast("double") / median).alias("deviation_percent"),
        )
    )


def _exact_medians(
    by_rate: SlicedSequence, slice_sizes: DataFrame, min_quotes: int
) -> DataFrame:
    """Compute the exact median per group, using slice sizes to sort only the slices that contain it."""
    size, offset = F.col("size"), F.col("before")
    count = F.sum(size).over(Window.partitionBy(*_GROUP))
    median_slices = (
        slice_sizes.withColumns(
            {"count": count, "before": F.sum(size).over(by_rate.across_slices()) - size}
        )
        .withColumns(
            {"lower": F.expr("(count + 1) div 2"), "upper": F.expr("count div 2 + 1")}
        )
        .filter(
            (F.col("count") >= min_quotes)
            & (offset < F.col("upper"))
            & (offset + size >= F.col("lower"))
        )
    )
    return (
        by_rate.joined(median_slices, "inner")
        .withColumn("rank", offset + F.row_number().over(by_rate.within_slice()))
        .filter(F.col("rank").between(F.col("lower"), F.col("upper")))
        .groupBy(*_GROUP)
        .agg(F.avg("rate").cast("decimal(17,9)").alias("median_rate"))
    )


def clipped_daily_rates(
    requests: DataFrame,
    responses: DataFrame,
    num_stddevs: int = 3,
    tail_length: int = 64,
) -> DataFrame:
    """Compute sigma-clipped daily means, iteratively dropping quotes beyond ``num_stddevs`` standard deviations.

    Clipping removes only extreme values, so a task can iterate using just a group's exact moments and its
    ``tail_length`` lowest and highest distinct rates. A group that exhausts a tail before converging is filtered
    to its current bounds and processed again with longer tails. ``tail_length`` never affects
    the result.
    """
    histogram = checkpoint(
        quotes(requests, responses)
        .groupBy("currency_code", row_date(), to_units(F.col("rate")).alias("units"))
        .agg(F.count("*").alias("copies"))
    )
    group_sizes = histogram.groupBy(*_GROUP).agg(F.sum("copies").alias("size"))
    converged = []
    while True:
        pass_result = checkpoint(_clip_pass(histogram, num_stddevs, tail_length))
        converged.append(pass_result.filter("settled"))
        unconverged = pass_result.filter(~F.col("settled"))
        if unconverged.isEmpty():
            break
        with_bounds = histogram.join(broadcast_if_small(unconverged), list(_GROUP))
        histogram = checkpoint(
            with_bounds.filter("units BETWEEN lowest AND highest").select(
                *histogram.columns
            )
        )
        tail_length = min(4 * tail_length, _MAX_TAIL_LENGTH)
    return (
        reduce(DataFrame.unionByName, converged)
        .join(group_sizes, list(_GROUP))
        .selectExpr(
            *_GROUP,
            "kept AS kept_count",
            "size - kept AS dropped_count",
            "mean AS clipped_mean",
        )
    )


def _clip_pass(histogram: DataFrame, num_stddevs: int, tail_length: int) -> DataFrame:
    def collect_tail(name: str, ascending: bool) -> DataFrame:
        # Filtering on rank lets Spark apply the limit in each partition before the shuffle.
        window = Window.partitionBy(*_GROUP).orderBy(
            F.asc("units") if ascending else F.desc("units")
        )
        extremes = histogram.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= tail_length
        )
        sorted_bins = F.sort_array(
            F.collect_list(F.array("units", "copies")), asc=ascending
        )
        return extremes.groupBy(*_GROUP).agg(sorted_bins.alias(name))

    # The sum of squared units can overflow 38 digits of precision, so it is split into three terms.
    whole = F.expr(f"units div {UNITS_PER_ONE}")
    fraction = F.col("units") % UNITS_PER_ONE
    terms = [
        F.lit(1),
        F.col("units"),
        whole * whole,
        whole * fraction,
        fraction * fraction,
    ]
    sums = [
        F.sum(term.cast("decimal(18,0)") * F.col("copies").cast("decimal(18,0)"))
        for term in terms
    ]
    groups = (
        histogram.groupBy(*_GROUP)
        .agg(F.array(*sums).alias("sums"))
        .join(collect_tail("lows", ascending=True), list(_GROUP))
        .join(collect_tail("highs", ascending=False), list(_GROUP))
    )

    @F.arrow_udf(_CLIP_RESULT_SCHEMA)
    def clip(sums: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        rows = zip(sums.to_pylist(), lows.to_pylist(), highs.to_pylist())
        return pa.array([_clip_group(*row, num_stddevs) for row in rows])

    return groups.select(*_GROUP, clip("sums", "lows", "highs").alias("clip")).select(
        *_GROUP, "clip.*"
    )


def _clip_group(
    sums: list[Decimal], lows: list[list[int]], highs: list[list[int]], num_stddevs: int
) -> dict:
    """Sigma-clip one group using exact integer arithmetic until it converges or a tail is exhausted."""
    count, total, whole_sq, cross_term, fraction_sq = map(int, sums)
    sum_sq = whole_sq * UNITS_PER_ONE**2 + 2 * cross_term * UNITS_PER_ONE + fraction_sq
    lower, upper = lows[0][0], highs[0][0]
    while lower < upper and lows and highs:
        # Maximum allowed distance from the mean, multiplied by the count.
        threshold = isqrt(
            num_stddevs**2 * count * (count * sum_sq - total**2) // max(count - 1, 1)
        )
        lower, upper = max(lower, -((threshold - total) // count)), min(
            upper, (total + threshold) // count
        )
        too_low = [e for e in lows if e[0] < lower]
        too_high = [e for e in highs if e[0] > upper]
        if not too_low and not too_high:
            break
        lows, highs = lows[len(too_low) :], highs[len(too_high) :]
        for units, frequency in too_low + too_high:
            count = count - frequency
            total = total - units * frequency
            sum_sq = sum_sq - units**2 * frequency
    mean = total / (count * UNITS_PER_ONE)
    return {
        "settled": bool(lows and highs),
        "kept": count,
        "mean": mean,
        "lowest": lower,
        "highest": upper,
    }
