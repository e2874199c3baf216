"""As-of joins against the rate history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.operators.history import quote_struct, quotes
from ratewell.operators.sequence import SlicedSequence, nearest


def with_quotes_as_of(
    df: DataFrame,
    time_col: str,
    requests: DataFrame,
    responses: DataFrame,
    codes: Sequence[str],
    look_ahead: bool = False,
) -> DataFrame:
    """Add ``before``, each currency's latest quote at or before ``time_col``, with no lookback limit.

    With ``look_ahead``, also add ``after``, the first quote with a later timestamp. Both are arrays aligned with
    ``codes``. Each element is a struct of ``timestamp``, ``id`` and ``rate``, or null if no quote matches.

    The distinct lookup times are unioned with the quotes into one ordered sequence, so the cost scales with the
    sum of the input sizes rather than their product, and any number of rows may share a timestamp.
    """
    lookup_times = df.selectExpr(
        f"`{time_col}` AS timestamp", "true AS asked", "0L AS id"
    ).dropna()
    responses = responses.filter(F.col("currency_code").isin(*codes))
    stored_quotes = quotes(requests, responses)
    timeline = SlicedSequence.of(
        stored_quotes.withColumn("asked", F.lit(False)).unionByName(
            lookup_times.distinct(), allowMissingColumns=True
        ),
        order=["timestamp", "asked", "id"],
        like=responses.selectExpr("timestamp", "false AS asked", "id").unionByName(
            lookup_times
        ),
    )
    sides = {"before": False, "after": True} if look_ahead else {"before": False}
    quote_cols = [
        F.when(F.col("currency_code") == code, quote_struct()) for code in codes
    ]
    filled = timeline.with_running(
        **{
            f"{side}_{i}": nearest(quote, sides[side])
            for side in sides
            for i, quote in enumerate(quote_cols)
        }
    )
    matched_quotes = filled.filter("asked").select(
        F.col("timestamp").alias(time_col),
        *[
            F.array(*[f"{side}_{i}" for i in range(len(codes))]).alias(side)
            for side in sides
        ],
    )
    return df.join(matched_quotes, time_col, "left")
