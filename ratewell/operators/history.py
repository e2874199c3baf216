"""Base views of the stored history, used by reports and models.

* A *good rate* is a response whose request succeeded.
* A *quote* is a good rate that is positive and has a timestamp.
* A *close* is a currency's last quote of a calendar day.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewell.functions.numbers import ratio
from ratewell.functions.times import epoch_micros
from ratewell.operators.sequence import SlicedSequence
from ratewell.settings import ERROR, SUCCESS

# Maximum epoch offset in microseconds (about 150,000 years) for packing a timestamp and an id into one decimal.
_MAX_TIME_OFFSET = 49 * 10**17


def is_success() -> Column:
    return F.col("status") == SUCCESS


def is_error() -> Column:
    return F.col("status") == ERROR


def is_usable_rate() -> Column:
    return F.col("timestamp").isNotNull() & (F.col("rate") > 0)


def row_date() -> Column:
    """Return the calendar date of the row's ``timestamp``."""
    return F.to_date("timestamp").alias("date")


def newest_first() -> list[Column]:
    """Return the store's recency ordering: descending timestamp with nulls first, then descending id."""
    return [F.desc_nulls_first("timestamp"), F.desc("id")]


def quote_struct() -> Column:
    """Return a quote as a struct that sorts by timestamp, then id."""
    return F.struct("timestamp", "id", "rate")


def with_recency_key(df: DataFrame) -> DataFrame:
    """Add ``place``, a numeric sort key that increases with recency as defined by :func:`newest_first`.

    Using a struct such as :func:`quote_struct` forces a sort-based aggregation, where each task sorts all of its
    rows. A numeric key allows hash aggregation, which keeps only one entry per group.
    """
    micros = F.greatest(
        F.least(epoch_micros(F.col("timestamp")), F.lit(_MAX_TIME_OFFSET)),
        F.lit(-_MAX_TIME_OFFSET),
    )
    micros = F.when(F.col("timestamp").isNull(), _MAX_TIME_OFFSET + 1).otherwise(micros)
    row_id = F.coalesce(F.col("id").cast("decimal(19,0)"), F.expr(f"{-(2**63) - 1}BD"))
    return df.withColumn(
        "place", micros.cast("decimal(19,0)") * F.expr(f"{2 * 10**19}BD") + row_id
    )


def successful_requests(requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` and ``request_time`` of each successful request."""
    return requests.filter(is_success()).selectExpr(
        "id AS request_id", "timestamp AS request_time"
    )


def completed_requests(requests: DataFrame) -> DataFrame:
    """Return ``id``, ``timestamp`` and ``failed`` for each timestamped request with a success or error status."""
    completed = requests.filter(
        F.col("timestamp").isNotNull() & (is_success() | is_error())
    )
    return completed.select("id", "timestamp", is_error().alias("failed"))


def good_rates(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the responses whose request succeeded.

    A sort-merge join would buffer and sort all rates in each task. A shuffle hash join streams them against a hash
    table of request ids instead.
    """
    return responses.join(
        successful_requests(requests).hint("shuffle_hash"), "request_id", "left_semi"
    )


def quotes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    return good_rates(requests, responses.filter(is_usable_rate())).drop("request_id")


def quote_sequence(requests: DataFrame, responses: DataFrame) -> SlicedSequence:
    """Return each currency's quotes ordered by timestamp and id."""
    return SlicedSequence.of(
        quotes(requests, responses),
        ["timestamp", "id"],
        ["currency_code"],
        like=responses,
    )


def snapshots(responses: DataFrame, codes: Iterable[str], *columns: str) -> DataFrame:
    """Pivot responses to one row per ``request_id``, with an array per column aligned with ``codes``.

    An element is null if the request has no response for that code. Duplicates resolve to the highest id.
    """
    ids_by_code = {
        code: F.when(F.col("currency_code") == code, F.col("id")) for code in codes
    }
    return (
        responses.filter(F.col("currency_code").isin(*ids_by_code))
        .groupBy("request_id")
        .agg(
            *[
                F.array(
                    *[F.max_by(name, id_col) for id_col in ids_by_code.values()]
                ).alias(name)
                for name in columns
            ]
        )
    )


def daily_closes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``close`` for each ``currency_code`` and ``date``.

    The row count scales with the number of days rather than rates, so windows partitioned by currency are safe here.
    """
    by_day = with_recency_key(quotes(requests, responses)).groupBy(
        "currency_code", row_date()
    )
    return by_day.agg(F.max_by("rate", "place").alias("close"))


def daily_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_close``, ``previous_date`` and ``log_return``, dropping each currency's first close."""
    by_date = Window.partitionBy("currency_code").orderBy("date")
    lag_cols = {
        "previous_close": F.lag("close").over(by_date),
        "previous_date": F.lag("date").over(by_date),
    }
    return (
        closes.withColumns(lag_cols)
        .filter(F.col("previous_close").isNotNull())
        .withColumn("log_return", F.log(ratio(F.col("close"), F.col("previous_close"))))
    )
