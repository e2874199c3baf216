"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewell.functions.numbers import from_units, to_units
from ratewell.functions.times import micros_between
from ratewell.operators.history import is_error, quotes

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_LOG2_REGISTERS = 14
_MESSAGE_BUCKETS = 4096
# The sketch stores doubles. Subtracting this offset keeps the units of every positive rate below 2^53, and so exact.
_MIDDLE_UNITS = 5 * 10**15


def approx_rate_quantiles(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each currency's quotes per month."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        quotes(requests, responses)
        .withColumn("from_middle", to_units(F.col("rate")) - _MIDDLE_UNITS)
        .groupBy("currency_code", _month())
        .agg(
            F.count("*").alias("quote_count"),
            *_approx_quantiles("from_middle", **quantiles),
        )
        .withColumns(
            {name: from_units(F.col(name) + _MIDDLE_UNITS) for name in quantiles}
        )
    )


def approx_latency_percentiles(polls: DataFrame) -> DataFrame:
    """Estimate the provider's median and tail latency per day, including failed polls."""
    requested_at = F.col("requested_at")
    completed_at = F.col("completed_at")
    return (
        polls.filter(completed_at >= requested_at)
        .select(
            "poll_id",
            F.to_date(requested_at).alias("date"),
            micros_between(requested_at, completed_at).alias("latency"),
        )
        .distinct()
        .groupBy("date")
        .agg(
            F.count("*").alias("poll_count"),
            F.max("latency").alias("max_micros"),
            *_approx_quantiles(
                "latency", p50_micros=0.5, p95_micros=0.95, p99_micros=0.99
            ),
        )
    )


def approx_distinct_quotes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate the distinct rate count per currency and month; rows with a null month hold the all-time rollup."""
    sketch = F.hll_sketch_agg(to_units(F.col("rate")), _LOG2_REGISTERS)
    return (
        quotes(requests, responses)
        .groupBy("currency_code", _month())
        .agg(F.count("*").alias("quotes"), sketch.alias("sketch"))
        .withColumn("month", F.explode(F.array("month", F.lit(None))))
        .groupBy("currency_code", "month")
        .agg(
            F.sum("quotes").alias("quote_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_rates"),
        )
    )


def approx_frequent_errors(requests: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the error messages that account for at least ``min_percent`` of errors with a non-null message.

    The first pass counts messages per hash bucket. A frequent message implies a frequent bucket, and there are at
    most ``100 / min_percent`` of those, so the second pass shuffles almost none of the long tail.
    """
    messages = requests.filter(is_error() & F.col("error_message").isNotNull()).select(
        "error_message",
        F.pmod(F.xxhash64("error_message"), F.lit(_MESSAGE_BUCKETS)).alias("bucket"),
    )
    bucket_counts = dict(messages.groupBy("bucket").count().collect())
    scaled_threshold = min_percent * sum(bucket_counts.values())
    frequent_buckets = [
        bucket
        for bucket, count in bucket_counts.items()
        if 100 * count >= scaled_threshold
    ]
    return (
        messages.filter(F.col("bucket").isin(frequent_buckets))
        .groupBy("error_message")
        .agg(F.count("*").alias("estimated_count"))
        .filter(100 * F.col("estimated_count") >= scaled_threshold)
    )


def _month() -> Column:
    return F.trunc(F.to_date("timestamp"), "month").alias("month")


def _approx_quantiles(column: str, **quantiles: float) -> list[Column]:
    """Return one aggregate expression per named quantile, all computed from a single sketch."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]
