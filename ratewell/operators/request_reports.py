"""Audit log reports: rates collected per request, and request success rates.

The detail reports are as large as the source tables. Pass ``ordered=False`` to skip their global sort when
writing to a table rather than displaying the rows.

Every cycle logs both a pending row and an outcome row, so a day without errors has a success rate of about
50 percent. Pass ``include_pending=False`` to exclude pending rows from the totals.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ratewell.functions.numbers import percent_of, format_rate
from ratewell.functions.times import timestamp_literal, interval
from ratewell.operators.history import is_error, is_success, newest_first, row_date
from ratewell.operators.lookup import filter_by_ids
from ratewell.session import estimate_num_partitions
from ratewell.settings import HISTORY_LENGTH, PENDING
from ratewell.sources.scratch import checkpoint

# Lookback periods for the activity report, keyed by label.
ACTIVITY_PERIODS = {
    "Last 24 hours": timedelta(hours=24),
    "Last 7 days": timedelta(days=7),
}

_REQUEST_ALIASES = {"id": "request_id", "timestamp": "request_time"}
_RATE_ALIASES = {"id": "response_id", "timestamp": "rate_timestamp"}


def with_rates(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join requests to their responses, keeping all columns. A request without responses appears once.

    Spark can split a request with very many rates across tasks in an inner join, but not in an outer join, so
    unmatched requests are unioned in separately. Both joins are hash joins, so no task has to buffer its rates.
    """
    # The joins reuse one shuffle of the requests only if both apply the same filters and renames to them.
    valid_requests = requests.filter("id IS NOT NULL")
    rates = responses.withColumnsRenamed(_RATE_ALIASES)
    join_condition = F.col("id") == F.col("request_id")
    unmatched = valid_requests.join(
        rates.select("request_id").distinct().hint("shuffle_hash"),
        join_condition,
        "left_anti",
    )
    matched = (
        valid_requests.hint("shuffle_hash")
        .join(rates, join_condition)
        .drop("request_id")
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).withColumnsRenamed(
        _REQUEST_ALIASES
    )


def request_rate_history(
    requests: DataFrame, responses: DataFrame, ordered: bool = True
) -> DataFrame:
    """Return one row per request and rate, newest first. A request without rates appears once."""
    history = with_rates(requests, responses)
    if ordered:
        # Sorting by id as well lets range partitioning split a skewed (time, currency) key.
        by_time_and_code = F.desc_nulls_first("request_time"), F.asc_nulls_last(
            "currency_code"
        )
        history = history.orderBy(
            *by_time_and_code, F.desc("request_id"), "response_id"
        )
    return history.select(
        "request_id",
        "request_time",
        "request_type",
        "status",
        "currency_code",
        "rate",
        "rate_timestamp",
    )


def request_rate_history_brief(
    requests: DataFrame, responses: DataFrame, ordered: bool = True
) -> DataFrame:
    """Return :func:`request_rate_history` without the request type and rate timestamp."""
    return request_rate_history(requests, responses, ordered).drop(
        "request_type", "rate_timestamp"
    )


def request_summary(
    requests: DataFrame, responses: DataFrame, ordered: bool = True
) -> DataFrame:
    """Return each request with its rate count and formatted rate list, newest first."""
    summary = _group_by_request(
        *_repartition_by_request(requests, responses), "status"
    ).agg(*_rate_list_aggs())
    return _shuffle_and_sort(summary) if ordered else summary


def request_summary_brief(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return only the id, rate count and rate list from :func:`request_summary`, unordered."""
    summary = request_summary(requests, responses, ordered=False)
    return summary.selectExpr(
        "request_id AS id", "currency_count", "currency_rates AS rates"
    )


def currency_coverage(
    requests: DataFrame, responses: DataFrame, ordered: bool = True
) -> DataFrame:
    """Return each request's sorted currency codes (``[null]`` if it has none), newest request first."""
    # collect_list skips nulls, so wrap the code in a struct to preserve the null for a request without rates.
    codes = F.sort_array(F.collect_list(F.struct("currency_code")))["currency_code"]
    coverage = _group_by_request(*_repartition_by_request(requests, responses)).agg(
        F.count("currency_code").alias("currencies_collected"),
        codes.alias("currency_list"),
    )
    return (_shuffle_and_sort(coverage) if ordered else coverage).withColumnRenamed(
        "request_time", "timestamp"
    )


def newest_requests(requests: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    return requests.orderBy(*newest_first()).limit(limit)


def recent_request_history(
    requests: DataFrame, responses: DataFrame, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """Return the latest audit rows with their error messages and rates."""
    latest = checkpoint(newest_requests(requests, limit))
    matching_rates = filter_by_ids(responses, "request_id", latest.select("id"))
    by_request = _group_by_request(
        latest, matching_rates, "request_type", "status", "error_message"
    )
    return _sort_by_recency(by_request.agg(*_rate_list_aggs()))


def status_counts(requests: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Count successes and errors in the latest audit rows. Returns no rows for an empty log."""
    counts = newest_requests(requests, limit).agg(
        *_outcome_counts("rows", "success_count", "error_count")
    )
    return counts.filter(F.col("rows") > 0).drop("rows")


def daily_success_rate(requests: DataFrame, include_pending: bool = True) -> DataFrame:
    """Return daily request, success and error counts with the success rate, newest day first."""
    success_rate = percent_of(F.col("successful_requests"), F.col("total_requests"))
    return (
        _apply_pending_filter(requests, include_pending)
        .groupBy(row_date())
        .agg(
            *_outcome_counts("total_requests", "successful_requests", "failed_requests")
        )
        .withColumn("success_rate_percent", success_rate)
        .orderBy(F.desc_nulls_first("date"))
    )


def hourly_distribution(requests: DataFrame, include_pending: bool = True) -> DataFrame:
    """Count requests, successes and errors by hour of day, across all days."""
    return (
        _apply_pending_filter(requests, include_pending)
        .groupBy(F.hour("timestamp").alias("hour_of_day"))
        .agg(*_outcome_counts("request_count", "successful_count", "error_count"))
        .orderBy(F.asc_nulls_last("hour_of_day"))
    )


def recent_activity(
    requests: DataFrame, as_of: datetime | None = None, include_pending: bool = True
) -> DataFrame:
    """Count outcomes for the 24-hour and 7-day lookback periods from ``as_of`` (default: now) in one scan.

    Always returns both rows. Requests with a timestamp after ``as_of`` are also counted.
    """

    def in_period(lookback: timedelta) -> Column:
        return F.col("timestamp") >= timestamp_literal(as_of) - interval(lookback)

    periods = [
        F.struct(
            F.lit(label).alias("period"),
            F.count_if(in_period(lookback)).alias("total_requests"),
            F.count_if(in_period(lookback) & is_success()).alias("successful"),
            F.count_if(in_period(lookback) & is_error()).alias("failed"),
        )
        for label, lookback in ACTIVITY_PERIODS.items()
    ]
    return (
        _apply_pending_filter(requests, include_pending)
        .filter(in_period(max(ACTIVITY_PERIODS.values())))
        .agg(F.array(*periods).alias("periods"))
        .select(F.inline("periods"))
        .withColumn(
            "success_rate", percent_of(F.col("successful"), F.col("total_requests"))
        )
    )


def _repartition_by_request(
    requests: DataFrame, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both tables by request id, scaling the partition count to keep each task's sort bounded."""
    num_partitions = estimate_num_partitions(requests, responses)
    return requests.repartition(num_partitions, "id"), responses.repartition(
        num_partitions, "request_id"
    )


def _group_by_request(
    requests: DataFrame, responses: DataFrame, *columns: str
) -> GroupedData:
    """Left join requests to their responses and group by request.

    Joining first drops orphaned rates before aggregation, and a sort-merge join leaves the rows already grouped.
    """
    renamed_requests = requests.withColumnsRenamed(_REQUEST_ALIASES)
    rates = responses.withColumnsRenamed(_RATE_ALIASES)
    return renamed_requests.join(rates.hint("merge"), "request_id", "left").groupBy(
        "request_id", "request_time", *columns
    )


def _rate_list_aggs() -> list[Column]:
    """Build aggregates for the rate count and the ``CODE: rate`` labels in insertion order."""
    label = F.concat("currency_code", F.lit(": "), format_rate(F.col("rate"))).alias(
        "label"
    )
    labels = F.sort_array(F.collect_list(F.struct("response_id", label)))["label"]
    count = F.count("response_id")
    rate_list = F.when(count > 0, F.array_join(labels, ", "))
    return [count.alias("currency_count"), rate_list.alias("currency_rates")]


def _sort_by_recency(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_first("request_time"), F.desc("request_id"))


def _shuffle_and_sort(df: DataFrame) -> DataFrame:
    """Rebalance, then sort newest first.

    A global sort reads its input twice, first to sample it. Shuffling beforehand avoids building the lists twice.
    """
    return _sort_by_recency(df.hint("rebalance", "request_time", "request_id"))


def _apply_pending_filter(requests: DataFrame, include_pending: bool) -> DataFrame:
    return requests if include_pending else requests.filter(F.col("status") != PENDING)


def _outcome_counts(
    total_alias: str, success_alias: str, error_alias: str
) -> list[Column]:
    return [
        F.count("*").alias(total_alias),
        F.count_if(is_success()).alias(success_alias),
        F.count_if(is_error()).alias(error_alias),
    ]
