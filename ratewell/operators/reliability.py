"""Reliability metrics for rate collection: errors, unresolved cycles, gaps, uptime and freshness."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewell.functions.numbers import percent_of
from ratewell.functions.times import (
    DAY,
    SECOND,
    timestamp_literal,
    interval,
    to_micros,
    micros_between,
    slot_number,
)
from ratewell.operators.history import (
    good_rates,
    is_error,
    is_success,
    row_date,
    completed_requests,
    snapshots,
    successful_requests,
)
from ratewell.operators.sequence import SlicedSequence
from ratewell.settings import (
    BASE_CURRENCY,
    ERROR,
    PENDING,
    POLL_INTERVAL,
    SUCCESS,
    TARGET_CURRENCIES,
)


def error_class() -> Column:
    """Extract the error class, which is the error message up to the first colon."""
    return F.substring_index("error_message", ":", 1).alias("error_class")


def error_breakdown(requests: DataFrame) -> DataFrame:
    """Summarise errors by day and error class, including each class's share of the daily total."""
    errors = requests.filter(is_error()).withColumn("date", row_date())
    class_stats = errors.groupBy("date", error_class()).agg(
        F.count("*").alias("error_count"),
        F.count_distinct("error_message").alias("distinct_messages"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    daily_counts = errors.groupBy(F.col("date").alias("day")).agg(
        F.count("*").alias("day_count")
    )
    share = percent_of(F.col("error_count"), F.col("day_count")).alias("share_percent")
    return class_stats.join(
        daily_counts, F.col("date").eqNullSafe(F.col("day"))
    ).select(
        "date",
        "error_class",
        "error_count",
        "distinct_messages",
        share,
        "first_at",
        "last_at",
    )


def cycle_outcomes(
    requests: DataFrame, timeout: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Match each pending row to the next row by id, if that row is a success or error within ``timeout``."""
    audit_log = SlicedSequence.of(
        requests.select("id", "timestamp", "status"), ["id"]
    ).with_next("timestamp", "status")
    duration = F.col("duration")
    is_resolved = F.col("next.status").isin(SUCCESS, ERROR) & duration.between(
        0, to_micros(timeout)
    )
    return (
        audit_log.filter(F.col("status") == PENDING)
        .withColumn(
            "duration", micros_between(F.col("timestamp"), F.col("next.timestamp"))
        )
        .select(
            F.col("id").alias("pending_id"),
            F.col("timestamp").alias("started_at"),
            F.when(is_resolved, F.col("next.id")).alias("outcome_id"),
            F.when(is_resolved, F.col("next.status"))
            .otherwise("unresolved")
            .alias("outcome"),
            F.when(is_resolved, duration).alias("duration_micros"),
        )
    )


def failure_streaks(requests: DataFrame, min_length: int = 2) -> DataFrame:
    """Find runs of consecutive errors among timestamped, completed requests, with each run's recovery time."""
    runs = SlicedSequence.of(
        completed_requests(requests), ["timestamp", "id"], like=requests
    ).runs("failed")
    return runs.filter(F.col("failed") & (F.col("length") >= min_length)).selectExpr(
        "first.id AS first_request_id",
        "first.timestamp AS started_at",
        "last.timestamp AS last_error_at",
        "length AS error_count",
        "next.timestamp AS recovered_at",
    )


def collection_gaps(
    requests: DataFrame, responses: DataFrame, poll_interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Find gaps longer than two poll intervals between a currency's successfully collected rates.

    A gap cannot fit inside a slot of two intervals, so only each slot's first and last timestamps are needed.
    The window partition size is therefore bounded by the date range, regardless of data volume.
    """
    gap_threshold = 2 * poll_interval
    slots = (
        good_rates(requests, responses.filter(F.col("timestamp").isNotNull()))
        .groupBy("currency_code", slot_number(F.col("timestamp"), gap_threshold))
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last_time"))
    )
    gap_duration = F.col("gap_end") - F.col("gap_start")
    missed_polls = F.floor(gap_duration.cast("bigint") / (poll_interval // SECOND)) - 1
    return (
        slots.withColumn(
            "gap_start",
            F.lag("last_time").over(
                Window.partitionBy("currency_code").orderBy("gap_end")
            ),
        )
        .filter(gap_duration > interval(gap_threshold))
        .select(
            "currency_code", "gap_start", "gap_end", missed_polls.alias("missed_polls")
        )
    )


def daily_uptime(
    requests: DataFrame, slot_length: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Count each day's slots with a success, with requests but no success, and with no requests, including empty days."""
    slots_per_day = DAY // slot_length
    timestamped = requests.filter(F.col("timestamp").isNotNull())
    slots = timestamped.groupBy(
        row_date(), slot_number(F.col("timestamp"), slot_length).alias("slot")
    ).agg(
        F.count_if(is_success()).alias("succeeded"),
        F.count_if(is_error()).alias("failed"),
    )
    calendar = timestamped.select(
        F.sequence(F.to_date(F.min("timestamp")), F.to_date(F.max("timestamp"))).alias(
            "days"
        )
    )
    up_slots = F.count_if(F.col("succeeded") > 0)
    return (
        slots.unionByName(
            calendar.select(F.explode("days").alias("date")), allowMissingColumns=True
        )
        .groupBy("date")
        .agg(
            up_slots.cast("int").alias("up_slots"),
            F.count_if(F.col("succeeded") == 0).cast("int").alias("failing_slots"),
            (slots_per_day - F.count("slot")).cast("int").alias("silent_slots"),
            percent_of(up_slots, F.lit(slots_per_day)).alias("uptime_percent"),
            percent_of(F.sum("succeeded"), F.sum("succeeded") + F.sum("failed")).alias(
                "settled_success_percent"
            ),
        )
    )


def rate_freshness(
    requests: DataFrame,
    responses: DataFrame,
    currencies: DataFrame,
    as_of: datetime | None = None,
    max_age: timedelta = 2 * POLL_INTERVAL,
) -> DataFrame:
    """Report the age of each currency's latest successfully collected rate at ``as_of``.

    Codes in ``currencies`` that have no such rate are included.
    """
    rates = good_rates(
        requests, responses.filter(F.col("timestamp") <= timestamp_literal(as_of))
    )
    age = F.col("age_seconds")
    state = (
        F.when(age.isNull(), "never")
        .when(age <= max_age // SECOND, "fresh")
        .otherwise("stale")
    )
    return (
        rates.unionByName(currencies.select("currency_code"), allowMissingColumns=True)
        .filter(F.col("currency_code") != BASE_CURRENCY)
        .groupBy("currency_code")
        .agg(F.max("timestamp").alias("last_seen"))
        .withColumn(
            "age_seconds",
            (timestamp_literal(as_of) - F.col("last_seen")).cast("bigint"),
        )
        .withColumn("state", state)
    )


def target_completeness(
    requests: DataFrame,
    responses: DataFrame,
    targets: Sequence[str] = TARGET_CURRENCIES,
) -> DataFrame:
    """Compute the percentage of successful requests that stored a rate, per day and target currency."""
    counts = [
        F.struct(
            F.lit(code).alias("currency_code"),
            F.count(F.col("id")[index]).alias("requests_with_rate"),
        )
        for index, code in enumerate(targets)
    ]
    completeness = percent_of(
        F.col("requests_with_rate"), F.col("successful_requests")
    ).alias("completeness_percent")
    return (
        successful_requests(requests)
        .join(snapshots(responses, targets, "id"), "request_id", "left")
        .groupBy(F.to_date("request_time").alias("date"))
        .agg(
            F.count("*").alias("successful_requests"), F.array(*counts).alias("counts")
        )
        .select("*", F.inline("counts"))
        .select(
            "date",
            "currency_code",
            "successful_requests",
            "requests_with_rate",
            completeness,
        )
    )
