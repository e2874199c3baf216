"""Daily currency volatility, movers, drawdowns and correlations. All public functions take ``daily_closes``."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewell.functions.numbers import percent_change, ratio
from ratewell.operators.graph import connected_components
from ratewell.operators.history import daily_returns
from ratewell.sources.scratch import checkpoint

MIN_SHARED_DAYS = 20
_CURRENCIES_PER_BLOCK = 24


def rolling_return_volatility(closes: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute daily log returns and their rolling sample standard deviation over ``window_days`` calendar days."""
    window = (
        Window.partitionBy("currency_code")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_returns(closes).select(
        "currency_code",
        "date",
        "log_return",
        F.count("*").over(window).alias("return_count"),
        F.stddev_samp("log_return").over(window).alias("volatility"),
    )


def top_daily_movers(closes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` currencies by absolute percentage change from the previous calendar day's close."""
    change = F.col("percentage_change")
    rank_window = Window.partitionBy("date").orderBy(
        F.abs(change).desc(), "currency_code"
    )
    return (
        daily_returns(closes)
        .withColumn(
            "percentage_change", percent_change(F.col("close"), F.col("previous_close"))
        )
        .where((F.datediff("date", "previous_date") == 1) & (change != 0))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .selectExpr(
            "date",
            "place",
            "currency_code",
            "close AS close_rate",
            "previous_close",
            "percentage_change",
        )
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each currency's maximum close-to-close drawdown in dollar value; a rising rate is a loss."""
    peak = F.min(F.struct("close", "date")).over(
        Window.partitionBy("currency_code").orderBy("date")
    )
    drawdown = ratio(F.col("close") - F.col("strongest.close"), F.col("close"))
    candidate = F.struct(
        (-drawdown).alias("gain"), "date", F.col("strongest.date").alias("since")
    )
    return (
        closes.withColumn("strongest", peak)
        .groupBy("currency_code")
        .agg(F.min(F.when(drawdown > 0, candidate)).alias("worst"))
        .select(
            "currency_code",
            F.coalesce(-100 * F.col("worst.gain"), F.lit(0.0)).alias(
                "drawdown_percent"
            ),
            F.col("worst.since").alias("from_date"),
            F.col("worst.date").alias("to_date"),
        )
    )


def return_correlations(
    closes: DataFrame, min_shared_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute the pairwise Pearson correlation of currency returns over each pair's shared dates.

    To avoid a self-join on date, each currency's returns are collected into a vector and hashed to a block.
    Each tile (a pair of blocks) is then computed independently as a small matrix.
    """
    vectors = checkpoint(
        daily_returns(closes)
        .groupBy("currency_code")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("date").alias("day"), "log_return")
            ).alias("series")
        )
        .where(F.size("series") >= min_shared_days)
        .selectExpr(
            "currency_code", "series.day AS days", "series.log_return AS returns"
        )
    )
    num_blocks = max(1, math.ceil(vectors.count() / _CURRENCIES_PER_BLOCK))
    tiles = (
        vectors.withColumn(
            "block", F.pmod(F.xxhash64("currency_code"), F.lit(num_blocks))
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
    )
    pairs = tiles.groupBy("row", "column").applyInPandas(
        _correlate_tile,
        "code_a string, code_b string, shared_days bigint, correlation double",
    )
    return pairs.where(F.col("shared_days") >= min_shared_days)


def currency_blocs(
    closes: DataFrame,
    min_correlation: float = 0.7,
    min_shared_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Group strongly correlated currencies into blocs (connected components), each labelled by its lowest code."""
    closes = checkpoint(closes)
    edges = return_correlations(closes, min_shared_days).where(
        F.col("correlation") >= min_correlation
    )
    components = connected_components(edges.select("code_a", "code_b")).toDF(
        "currency_code", "bloc"
    )
    members = (
        closes.select("currency_code")
        .distinct()
        .join(components, "currency_code", "left")
        .withColumn("bloc", F.coalesce("bloc", "currency_code"))
    )
    sizes = members.groupBy("bloc").agg(F.count("*").alias("bloc_size"))
    return members.join(sizes, "bloc").select("currency_code", "bloc", "bloc_size")


def _correlate_tile(tile: pd.DataFrame) -> pd.DataFrame:
    tile = tile.sort_values("currency_code")
    codes = tile["currency_code"].to_numpy()
    blocks = tile["block"].to_numpy()
    all_days = np.unique(np.concatenate(tile["days"].tolist()))
    matrix = np.full((len(tile), len(all_days)), np.nan)
    for row, days, returns in zip(matrix, tile["days"], tile["returns"]):
        row[np.searchsorted(all_days, days)] = returns

    idx_a, idx_b = np.triu_indices(len(tile), 1)
    if tile["row"].iat[0] != tile["column"].iat[0]:
        is_cross_block = blocks[idx_a] != blocks[idx_b]
        idx_a = idx_a[is_cross_block]
        idx_b = idx_b[is_cross_block]
    is_missing = np.isnan(matrix[idx_a] + matrix[idx_b])
    x, y = np.ma.array(matrix[idx_a], mask=is_missing), np.ma.array(
        matrix[idx_b], mask=is_missing
    )
    has_variance = ((x.ptp(axis=1) > 0) & (y.ptp(axis=1) > 0)).filled(False)
    x, y = (
        (values - values.mean(axis=1, keepdims=True)).filled(0) for values in (x, y)
    )
    denominator = np.where(
        has_variance, np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)), np.nan
    )
    return pd.DataFrame(
        {
            "code_a": codes[idx_a],
            "code_b": codes[idx_b],
            "shared_days": (~is_missing).sum(axis=1),
            "correlation": np.clip((x * y).sum(axis=1) / denominator, -1, 1),
        }
    )
