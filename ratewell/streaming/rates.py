"""Maintain daily trends and rate jumps from a response stream joined to a static requests table."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewell.functions.numbers import percent_change
from ratewell.functions.times import HOUR, slot_number, week_of
from ratewell.operators.history import good_rates, quote_struct, quotes
from ratewell.operators.rate_reports import (
    TOTALS_SCHEMA,
    daily_totals,
    merge_daily_totals,
    trends_from_totals,
)
from ratewell.operators.sequence import SlicedSequence
from ratewell.schemas import RATE_TYPE
from ratewell.settings import POLL_INTERVAL
from ratewell.sources.scratch import broadcast_if_small, checkpoint
from ratewell.sources.store import Store, Table
from ratewell.streaming.runner import prune_requests, start_stream

_HOUR_KEYS = ["currency_code", "hour"]
_HOUR_FIELDS = "currency_code string, hour bigint"
_QUOTE_FIELDS = f"timestamp timestamp_ntz, id bigint, rate {RATE_TYPE}"

DAILY_TRENDS = Table("daily_trends", TOTALS_SCHEMA, "trunc(date, 'month')")
SEEN_QUOTES = Table(
    "seen_quotes",
    f"{_HOUR_FIELDS}, {_QUOTE_FIELDS}",
    "to_date(timestamp)",
    sort_by=("hour",),
)
HOUR_BOUNDARIES = Table(
    "hour_edges",
    f"{_HOUR_FIELDS}, first struct<{_QUOTE_FIELDS}>, last struct<{_QUOTE_FIELDS}>",
    "trunc(to_date(first.timestamp), 'week')",
)
# One row for each week in which a currency has quotes.
QUOTED_WEEKS = Table("quoted_weeks", "currency_code string, week date")
JUMPS = Table(
    "jumps",
    f"{_HOUR_FIELDS}, {_QUOTE_FIELDS}, previous_rate {RATE_TYPE}, opens_hour boolean",
    "trunc(to_date(timestamp), 'week')",
)


def start_daily_trends(
    requests: DataFrame,
    responses: DataFrame,
    path: str,
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Merge each batch's valid rates into the stored daily totals, however late they arrive."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        new_totals = checkpoint(
            daily_totals(good_rates(prune_requests(batch, requests), batch))
        )
        months = DAILY_TRENDS.periods_of(new_totals)
        store.replace(
            DAILY_TRENDS,
            merge_daily_totals(
                store.read(DAILY_TRENDS, months).unionByName(new_totals)
            ),
            months,
        )

    return start_stream(
        responses, process_batch, path, "daily_trends", [DAILY_TRENDS], interval
    )


def read_daily_trends(store: Store) -> DataFrame:
    return trends_from_totals(store.read(DAILY_TRENDS))


def start_rate_jumps(
    requests: DataFrame,
    responses: DataFrame,
    path: str,
    threshold: Decimal = Decimal("0.01"),
    interval: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain ``jumps`` with quotes whose relative change from the previous quote exceeds ``threshold``.

    A late quote also affects whether the next quote is a jump. Each batch therefore recomputes every (currency,
    hour) it adds to, plus the first quote of the next non-empty hour. Adjacent quotes are looked up in a table of
    each hour's first and last quote. A batch overwrites only the affected weekly partitions of that table, and
    additionally reads only each currency's previous and next non-empty weeks, regardless of the gap.
    """
    process_batch = partial(_update_jumps, requests=requests, threshold=threshold)
    return start_stream(
        responses,
        process_batch,
        path,
        "jumps",
        [SEEN_QUOTES, HOUR_BOUNDARIES, QUOTED_WEEKS, JUMPS],
        interval,
    )


def read_jumps(store: Store) -> DataFrame:
    change = percent_change(F.col("rate"), F.col("previous_rate")).alias(
        "percentage_change"
    )
    return store.read(JUMPS).select(
        F.col("id").alias("response_id"),
        "currency_code",
        "timestamp",
        "rate",
        "previous_rate",
        change,
    )


def _update_jumps(
    store: Store, batch: DataFrame, requests: DataFrame, threshold: Decimal
) -> None:
    hour = slot_number(F.col("timestamp"), HOUR)
    new_quotes = checkpoint(
        quotes(prune_requests(batch, requests), batch).withColumn("hour", hour)
    )
    batch_weeks = _get_batch_weeks(store.read(QUOTED_WEEKS), new_quotes)
    updated_weeks, prev_weeks, next_weeks, has_new_weeks = batch_weeks.agg(
        *map(F.collect_set, ["week", "before", "after"]), F.bool_or("is_new")
    ).first()
    if not updated_weeks:
        return
    hours = checkpoint(
        _merge_hour_boundaries(
            store.read(HOUR_BOUNDARIES, updated_weeks + prev_weeks + next_weeks),
            new_quotes,
        )
    )
    affected_hours = hours.filter("touched OR follows_touched")
    # Collects only one row per calendar day.
    first_hour_by_day = dict(
        affected_hours.groupBy(F.to_date("first.timestamp"))
        .agg(F.min("hour"))
        .collect()
    )

    existing_quotes = store.read(SEEN_QUOTES, first_hour_by_day).filter(
        F.col("hour") >= min(first_hour_by_day.values())
    )
    candidates = _with_previous_rate(
        existing_quotes.unionByName(new_quotes), affected_hours
    )
    jumps = candidates.filter(
        F.abs(F.col("rate") - F.col("previous_rate"))
        > F.col("previous_rate") * threshold
    )
    affected_weeks = set(map(week_of, first_hour_by_day))
    unchanged_jumps = (
        store.read(JUMPS, affected_weeks)
        .join(
            affected_hours.select(*_HOUR_KEYS, "touched", "follows_touched"),
            _HOUR_KEYS,
            "left",
        )
        .filter("(touched OR follows_touched AND opens_hour) IS NOT TRUE")
    )
    with store.in_parallel():
        store.replace(
            JUMPS,
            unchanged_jumps.select(*jumps.columns).unionByName(jumps),
            affected_weeks,
        )
        store.replace(
            HOUR_BOUNDARIES,
            hours.filter(F.expr(HOUR_BOUNDARIES.period).isin(updated_weeks)),
            updated_weeks,
        )
        store.append(SEEN_QUOTES, new_quotes)
        if has_new_weeks:
            store.append(QUOTED_WEEKS, batch_weeks.filter("is_new"))


def _get_batch_weeks(quoted_weeks: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Return the batch's weeks per currency with ``is_new`` and adjacent non-empty weeks (``before``, ``after``)."""
    currency_window = Window.partitionBy("currency_code").orderBy("week")
    return (
        quoted_weeks.withColumn("touched", F.lit(False))
        .union(new_quotes.selectExpr("currency_code", JUMPS.period, "true"))
        .groupBy("currency_code", "week")
        .agg(
            F.bool_or("touched").alias("touched"), F.bool_and("touched").alias("is_new")
        )
        .withColumns(
            {
                "before": F.lag("week").over(currency_window),
                "after": F.lead("week").over(currency_window),
            }
        )
        .filter("touched")
    )


def _merge_hour_boundaries(boundaries: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Update each hour's first and last quote, flag hours with new quotes, and add the previous hour's last rate."""
    new_boundaries = new_quotes.select(
        *_HOUR_KEYS, quote_struct().alias("first"), quote_struct().alias("last")
    )
    currency_window = Window.partitionBy("currency_code").orderBy("hour")
    return (
        boundaries.withColumn("touched", F.lit(False))
        .unionByName(new_boundaries.withColumn("touched", F.lit(True)))
        .groupBy(*_HOUR_KEYS)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bool_or("touched").alias("touched"),
        )
        .withColumn("previous_rate", F.lag("last.rate").over(currency_window))
        .withColumn("follows_touched", F.lag("touched").over(currency_window))
    )


def _with_previous_rate(all_quotes: DataFrame, affected_hours: DataFrame) -> DataFrame:
    """Return each affected hour's first quote and all other quotes in ``touched`` hours, with ``previous_rate``."""
    hour_quotes = all_quotes.join(
        broadcast_if_small(affected_hours.filter("touched").select(*_HOUR_KEYS)),
        _HOUR_KEYS,
    )
    subsequent_quotes = (
        SlicedSequence.of(hour_quotes, ["timestamp", "id"], _HOUR_KEYS, like=all_quotes)
        .with_previous("rate")
        .filter(F.col("previous").isNotNull())
        .selectExpr(
            *_HOUR_KEYS,
            "timestamp",
            "id",
            "rate",
            "previous.rate AS previous_rate",
            "false AS opens_hour",
        )
    )
    return subsequent_quotes.unionByName(
        affected_hours.selectExpr(
            *_HOUR_KEYS, "first.*", "previous_rate", "true AS opens_hour"
        )
    )
