"""Rebasing, cross rates, currency conversion, imputation and validation based on the stored rates."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewell.functions.times import DAY, interval, micros_between
from ratewell.operators.asof import with_quotes_as_of
from ratewell.operators.history import (
    good_rates,
    is_usable_rate,
    snapshots,
    successful_requests,
)
from ratewell.operators.payloads import decode_polls, extract_rates
from ratewell.settings import BASE_CURRENCY, TARGET_CURRENCIES
from ratewell.sources.scratch import checkpoint


def rebase_rates(
    requests: DataFrame, responses: DataFrame, base: str = "EUR"
) -> DataFrame:
    """Convert every successful snapshot that quotes ``base`` to rates per unit of ``base``."""
    code, rate = F.col("currency_code"), F.col("rate")
    is_base = code == base
    # The aggregation leaves one row per request and currency, which bounds the window partition size.
    base_rate = F.max(F.when(is_base, rate)).over(Window.partitionBy("request_id"))
    return (
        responses.filter((rate > 0) & (code != BASE_CURRENCY))
        .groupBy("request_id", "currency_code")
        .agg(F.max_by(rate.cast("double"), "id").alias("rate"))
        .withColumn("base_rate", base_rate)
        .filter(F.col("base_rate").isNotNull())
        .join(successful_requests(requests), "request_id")
        .select(
            "request_id",
            F.when(is_base, BASE_CURRENCY).otherwise(code).alias("currency_code"),
            "request_time",
            (F.when(is_base, 1.0).otherwise(rate) / F.col("base_rate")).alias(
                "rate_per_base"
            ),
        )
    )


def daily_cross_rates(
    requests: DataFrame,
    responses: DataFrame,
    targets: Sequence[str] = TARGET_CURRENCIES,
) -> DataFrame:
    """Return the daily mean, min and max cross rate for each pair of targets, using quotes from the same request.

    Cross rates are aggregated in wide format; only the daily results are exploded to one row per pair.
    """
    valid_snapshots = good_rates(
        requests,
        snapshots(responses.filter(is_usable_rate()), targets, "rate", "timestamp"),
    )
    per_origin = valid_snapshots.select(
        F.col("rate").cast("array<double>"),
        F.posexplode("timestamp").alias("origin", "quoted_at"),
    ).filter(F.col("quoted_at").isNotNull())

    def build_cross_stats(target_idx: int) -> Column:
        cross_rate = F.col("rate")[target_idx] / F.col("rate")[F.col("origin")]
        return F.struct(
            F.lit(targets[target_idx]).alias("to_code"),
            "date",
            F.avg(cross_rate).alias("avg_cross"),
            F.min(cross_rate).alias("min_cross"),
            F.max(cross_rate).alias("max_cross"),
            F.count(cross_rate).alias("sample_count"),
        )

    return (
        per_origin.withColumn("date", F.to_date("quoted_at"))
        .groupBy("origin", "date")
        .agg(F.array(*map(build_cross_stats, range(len(targets)))).alias("crosses"))
        .select(
            F.lit(list(targets))[F.col("origin")].alias("from_code"),
            F.inline("crosses"),
        )
        .filter((F.col("from_code") != F.col("to_code")) & (F.col("sample_count") > 0))
    )


def convert_amounts_asof(
    amounts: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    targets: Sequence[str] = TARGET_CURRENCIES,
) -> DataFrame:
    """Convert each dollar ``value`` to every target currency using the rate as of ``ts``."""
    quote = F.col("before")[F.col("at")]
    return (
        with_quotes_as_of(amounts, "ts", requests, responses, targets)
        .select("*", F.posexplode(F.lit(list(targets))).alias("at", "currency_code"))
        .select(
            *amounts.columns,
            "currency_code",
            quote["rate"].alias("rate"),
            quote["timestamp"].alias("rate_timestamp"),
            (F.col("value") * quote["rate"]).alias("converted"),
        )
    )


def fill_missing_targets(
    requests: DataFrame,
    responses: DataFrame,
    targets: Sequence[str] = TARGET_CURRENCIES,
) -> DataFrame:
    """Impute the missing target rates of successful, timestamped requests from the previous and next quotes."""
    incomplete_requests = checkpoint(
        successful_requests(requests)
        .dropna()
        .join(
            snapshots(responses.filter(is_usable_rate()), targets, "id"),
            "request_id",
            "left",
        )
        .filter(F.col("id").isNull() | F.exists("id", F.isnull))
    )
    target_idx = F.col("at")
    prev_quote = F.col("before")[target_idx]
    next_quote = F.col("after")[target_idx]
    weight = micros_between(
        prev_quote["timestamp"], F.col("request_time")
    ) / micros_between(prev_quote["timestamp"], next_quote["timestamp"])
    interpolated = (
        prev_quote["rate"] + (next_quote["rate"] - prev_quote["rate"]) * weight
    )
    method = (
        F.when(prev_quote.isNotNull() & next_quote.isNotNull(), "interpolated")
        .when(prev_quote.isNotNull() | next_quote.isNotNull(), "nearest")
        .otherwise("none")
    )
    return (
        with_quotes_as_of(
            incomplete_requests,
            "request_time",
            requests,
            responses,
            targets,
            look_ahead=True,
        )
        .select("*", F.posexplode(F.lit(list(targets))).alias("at", "currency_code"))
        .filter(F.col("id")[target_idx].isNull())
        .select(
            "request_id",
            "currency_code",
            F.coalesce(interpolated, prev_quote["rate"], next_quote["rate"]).alias(
                "estimated_rate"
            ),
            method.alias("method"),
        )
    )


def screen_captured_rates(
    polls: DataFrame,
    requests: DataFrame,
    responses: DataFrame,
    targets: Sequence[str] = TARGET_CURRENCIES,
    tolerance: Decimal = Decimal("0.02"),
    max_age: timedelta = DAY,
) -> DataFrame:
    """Validate each captured target rate against the latest stored quote that is at most ``max_age`` old."""
    decoded = checkpoint(
        decode_polls(polls, targets).select(
            "poll_id", "completed_at", "error_message", "rates"
        )
    )
    polls_with_quotes = with_quotes_as_of(
        decoded, "completed_at", requests, responses, targets
    )
    quote = F.col("before")[F.col("pos") - 1]
    stored_rate = F.when(
        F.col("completed_at") - quote["timestamp"] <= interval(max_age), quote["rate"]
    )
    # A scale of 26 fits the full shortest decimal representation of any double close to a storable rate.
    is_close = (
        F.col("rate")
        .try_cast("decimal(38,26)")
        .between(stored_rate * (1 - tolerance), stored_rate * (1 + tolerance))
    )
    return extract_rates(polls_with_quotes, "completed_at", "before").select(
        "poll_id",
        "currency_code",
        F.col("rate").alias("captured_rate"),
        stored_rate.alias("stored_rate"),
        F.when(stored_rate.isNull(), "no_reference")
        .when(is_close, "ok")
        .otherwise("suspect")
        .alias("verdict"),
    )
