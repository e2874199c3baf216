"""Per-currency reports over successfully collected rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewell.functions.numbers import (
    exact_stddev,
    exact_mean,
    percent_change,
    sum_rates,
    relative_change,
)
from ratewell.operators.history import good_rates, row_date, with_recency_key
from ratewell.schemas import RATE_TYPE
from ratewell.settings import SUCCESS

TOTALS_SCHEMA = (
    f"currency_code string, date date, rate_sum decimal(30,8), min_rate {RATE_TYPE}, max_rate {RATE_TYPE}, "
    "sample_count bigint"
)
_BUCKETS_PER_DEPTH = 16


def latest_n_per_currency(rates: DataFrame, depth: int = 1) -> DataFrame:
    """Return the latest ``depth`` rows per currency, with a 1-based ``recency`` rank.

    Ranking all rates would make each task sort its whole input. Instead, each currency's rates are hashed into a few
    buckets and only the latest row per bucket is ranked. When ``depth > 1``, those candidates provide a lower bound
    that filters the rates before the final ranking.
    """

    def rank_and_limit(df: DataFrame) -> DataFrame:
        recency = F.row_number().over(
            Window.partitionBy("currency_code").orderBy(F.desc("place"))
        )
        return df.withColumn("recency", recency).filter(F.col("recency") <= depth)

    keyed = with_recency_key(rates)
    buckets = keyed.groupBy(
        "currency_code", F.pmod(F.xxhash64("id"), F.lit(_BUCKETS_PER_DEPTH * depth))
    )
    latest_values = [
        F.max_by(name, "place").alias(name)
        for name in rates.columns
        if name != "currency_code"
    ]
    latest = rank_and_limit(buckets.agg(F.max("place").alias("place"), *latest_values))
    if depth > 1:
        lower_bounds = latest.filter(F.col("recency") == depth).selectExpr(
            "currency_code AS floor_code", "place AS floor"
        )
        with_bounds = keyed.join(
            lower_bounds.hint("broadcast"),
            F.expr("currency_code <=> floor_code"),
            "left",
        )
        latest = rank_and_limit(with_bounds.filter("floor IS NULL OR place >= floor"))
    return latest.select(*rates.columns, "recency")


def latest_rates(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest successfully collected rate per currency, ordered by currency code."""
    return (
        latest_n_per_currency(good_rates(requests, responses))
        .select("currency_code", "rate", "timestamp", F.lit(SUCCESS).alias("status"))
        .orderBy("currency_code")
    )


def rate_comparison(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the legacy current-versus-previous report, kept for consumers that depend on its exact output.

    It skips the first currency rather than each currency's latest rate, so each remaining latest rate is
    compared with itself. Use :func:`rate_change` for the correct comparison.
    """
    return comparison_from_latest(latest_rates(requests, responses))


def comparison_from_latest(latest: DataFrame) -> DataFrame:
    """Build the :func:`rate_comparison` report from precomputed latest rates."""
    rate = F.col("rate")
    change = percent_change(rate, rate).alias("percentage_change")
    remaining = latest.orderBy("currency_code").offset(1)
    return remaining.select(
        "currency_code", rate.alias("current_rate"), rate.alias("previous_rate"), change
    )


def rate_change(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare each currency's two latest successfully collected rates, largest relative change first."""
    current = F.col("current_rate")
    previous = F.col("previous_rate")
    return (
        latest_n_per_currency(good_rates(requests, responses), depth=2)
        .groupBy("currency_code")
        .agg(
            F.min_by("rate", "recency").alias("current_rate"),
            F.max(F.when(F.col("recency") == 2, F.col("rate"))).alias("previous_rate"),
        )
        .filter(previous.isNotNull())
        .withColumn("percentage_change", percent_change(current, previous))
        .orderBy(
            F.abs(relative_change(current, previous)).desc_nulls_last(), "currency_code"
        )
    )


def daily_totals(rates: DataFrame) -> DataFrame:
    """Compute the exact sum, min, max and count per currency and day. Unlike means, these can be merged later."""
    return rates.groupBy("currency_code", row_date()).agg(
        sum_rates(F.col("rate")).alias("rate_sum"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.count("*").alias("sample_count"),
    )


def merge_daily_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge :func:`daily_totals` rows by currency and day, also computing ``extra_aggs``."""
    return totals.groupBy("currency_code", "date").agg(
        F.sum("rate_sum").alias("rate_sum"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
        F.sum("sample_count").alias("sample_count"),
        *extra_aggs,
    )


def trends_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert :func:`daily_totals` to the trend report columns, followed by ``extra_columns``."""
    mean = exact_mean(F.col("rate_sum"), F.col("sample_count"), "decimal(20,12)").alias(
        "avg_rate"
    )
    return totals.select(
        "currency_code",
        "date",
        mean,
        "min_rate",
        "max_rate",
        "sample_count",
        *extra_columns,
    )


def daily_rate_trends(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the mean, min and max successfully collected rate per currency and day, using the rate's timestamp."""
    trends = trends_from_totals(daily_totals(good_rates(requests, responses)))
    return trends.orderBy("currency_code", F.desc_nulls_first("date"))


def currency_volatility(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Rank currencies by the absolute standard deviation of their successfully collected rates, lowest first.

    Many collectors store the same rate. Counting duplicates first limits wide-decimal arithmetic to distinct rates.
    """
    output_type = "decimal(15,6)"
    rate = F.col("rate")
    frequency = F.col("count")
    return (
        good_rates(requests, responses)
        .groupBy("currency_code", "rate")
        .count()
        .groupBy("currency_code")
        .agg(
            F.sum(frequency).alias("data_points"),
            exact_mean(
                F.sum(rate * frequency.cast("decimal(14,0)")),
                F.sum(frequency),
                output_type,
            ).alias("average_rate"),
            exact_stddev(rate, frequency).alias("rate_volatility"),
            F.min("rate").cast(output_type).alias("min_rate"),
            F.max("rate").cast(output_type).alias("max_rate"),
        )
        .orderBy(F.asc_nulls_last("rate_volatility"), "currency_code")
    )
