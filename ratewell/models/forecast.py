"""Forecast each currency's next daily close.

The predicted log return is a weighted sum of three signals, all known before the day begins:

* ``drift``: the median of the currency's recent non-zero daily returns, times the days since its last close;
* ``momentum``: the previous return;
* ``rebound``: the reversion to the previous day's mean log rate, if that day closed on a bad tick.

Weights are shared across currencies, fitted separately for weekends and weekdays, and minimise the mean absolute
error (MAE) over the training period. They are then shrunk towards a no-change forecast. The shrinkage factor is
tuned on the last quarter of that period, using weights fitted with that quarter held out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewell.operators.history import daily_returns, row_date, quotes, with_recency_key
from ratewell.sources.scratch import checkpoint

_CANDIDATE_WEIGHTS = {
    "drift": [0.0, 0.25, 0.5, 0.75, 1.0],
    "momentum": [-0.5, -0.25, -0.1, 0.0, 0.1, 0.25, 0.5],
    "rebound": [0.0, 0.5, 1.0],
}
_DRIFT_RETURNS = 30
_MIN_MOVES = 5
_BAD_TICK_THRESHOLD = 0.05
_SHRINK_FACTORS = [0.0, 0.25, 0.5, 0.75, 1.0]
_WEIGHT_COLUMNS = [f"{signal}_weight" for signal in _CANDIDATE_WEIGHTS]


def forecast_daily_close(
    requests: DataFrame, responses: DataFrame, test_from: date
) -> DataFrame:
    """Train on closes before ``test_from`` and produce a one-step-ahead forecast for each remaining close."""
    signals = checkpoint(_compute_signals(quotes(requests, responses)))
    weights = _fit_shrunk_weights(signals.filter(F.col("date") < test_from))
    predictions = (
        signals.filter(F.col("date") >= test_from)
        .join(weights, "weekend", "left")
        .withColumn("predicted", F.zeroifnull(_predicted_return()))
    )
    return predictions.select(
        "currency_code",
        "date",
        "previous_close",
        F.col("close").alias("actual_close"),
        (F.col("previous_close") * F.exp("predicted")).alias("forecast_close"),
    )


def fit_weights(signals: DataFrame) -> DataFrame:
    """Grid-search the candidate weights for the lowest MAE, separately for weekends and weekdays."""
    for name, candidates in zip(_WEIGHT_COLUMNS, _CANDIDATE_WEIGHTS.values()):
        signals = signals.withColumn(name, F.explode(F.lit(candidates)))
    return _select_best_params(signals, _WEIGHT_COLUMNS)


def _fit_shrunk_weights(training: DataFrame) -> DataFrame:
    shrunk_weights = {name: F.col(name) * F.col("factor") for name in _WEIGHT_COLUMNS}
    min_date, max_date = training.agg(F.min("date"), F.max("date")).first()
    is_holdout = F.col("date") >= F.lit(
        max_date and max_date - (max_date - min_date) // 4
    )
    trials = training.filter(is_holdout).join(
        fit_weights(training.filter(~is_holdout)), "weekend"
    )
    trials = trials.withColumn("factor", F.explode(F.lit(_SHRINK_FACTORS))).withColumns(
        shrunk_weights
    )
    return (
        fit_weights(training)
        .join(_select_best_params(trials, ["factor"]), "weekend")
        .withColumns(shrunk_weights)
    )


def _select_best_params(trials: DataFrame, param_cols: list[str]) -> DataFrame:
    """Select the ``param_cols`` values with the lowest MAE per ``weekend`` group, breaking ties by smallest L1 norm."""
    mae = F.round(F.avg(F.abs(F.col("log_return") - _predicted_return())), 12)
    return (
        trials.groupBy("weekend", *param_cols)
        .agg(mae.alias("error"))
        .groupBy("weekend")
        .agg(
            F.min(
                F.struct(
                    "error", sum(map(F.abs, param_cols)).alias("size"), *param_cols
                )
            ).alias("best")
        )
        .select("weekend", *[f"best.{name}" for name in param_cols])
    )


def _compute_signals(history: DataFrame) -> DataFrame:
    by_date = Window.partitionBy("currency_code").orderBy("date")
    daily_closes = (
        with_recency_key(history)
        .groupBy("currency_code", row_date())
        .agg(
            F.max_by("rate", "place").alias("close"),
            F.avg(F.log("rate")).alias("level"),
        )
    )
    reversion = F.lag(F.col("level") - F.log("close")).over(by_date)
    gap_days = F.datediff("date", "previous_date")
    move = F.nullif(F.col("log_return") / gap_days, F.lit(0.0))
    lookback = by_date.rowsBetween(-_DRIFT_RETURNS, -1)
    median_move = F.when(
        F.count(move).over(lookback) >= _MIN_MOVES,
        F.percentile(move, 0.5).over(lookback),
    )
    return daily_returns(daily_closes.withColumn("way_back", reversion)).withColumns(
        {
            "drift": F.zeroifnull(median_move) * gap_days,
            "momentum": F.lag("log_return", 1, 0.0).over(by_date),
            "rebound": F.when(
                F.abs("way_back") > _BAD_TICK_THRESHOLD, F.col("way_back")
            ).otherwise(0.0),
            "weekend": F.weekday("date") >= 5,
        }
    )


def _predicted_return() -> Column:
    return sum(
        F.col(signal) * F.col(f"{signal}_weight") for signal in _CANDIDATE_WEIGHTS
    )
