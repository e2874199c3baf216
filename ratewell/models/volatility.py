"""Volatility clustering models, per currency and market-wide.

Spark first aggregates quotes to one value per day, so the input to each fit is bounded by the number of days.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewell.operators.history import daily_returns

_MAX_PERSISTENCE = 0.99
# Prior pseudo-counts for regime transitions; they stop isolated volatile days from being labelled as regimes.
_PRIOR_MOVES = np.array([[20.0, 1.0], [1.0, 20.0]])
_MIN_GAIN = 1e-9
_MIN_VARIANCE = 1e-4


def volatility_forecast(closes: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit GARCH(1,1) with variance targeting to each currency and forecast its next-day volatility.

    The likelihood is maximized by a vectorized grid search in steps of 0.01, which avoids local optima.
    """
    by_currency = Window.partitionBy("currency_code")
    can_fit = (F.count("*").over(by_currency) >= min_returns) & F.bool_or(
        F.col("log_return") != 0
    ).over(by_currency)
    schema = (
        "currency_code string, return_count bigint, mean_square double, alpha double, beta double, "
        "loss double, next_volatility double"
    )
    return (
        daily_returns(closes)
        .select("currency_code", "date", "log_return", can_fit.alias("fits"))
        .where("fits")
        .groupBy("currency_code")
        .applyInPandas(_fit_garch, schema)
    )


def volatility_regimes(closes: DataFrame) -> DataFrame:
    """Label every day that has a close as ``calm`` or ``turbulent`` with a two-state hidden Markov model.

    A day's ``turbulence`` is the median absolute return of the currencies that moved, each normalized by its own
    median, so a single devaluation cannot trigger a regime. Weekends and weekdays use separate baselines.
    When most rates are unchanged, ``turbulence`` is null and the label is inferred from the surrounding days.
    """
    abs_return = F.when(
        F.col("log_return") != 0,
        F.abs("log_return") / F.sqrt(F.datediff("date", "previous_date")),
    )
    normalized_returns = daily_returns(closes).select(
        "date",
        "log_return",
        (
            abs_return / F.median(abs_return).over(Window.partitionBy("currency_code"))
        ).alias("size"),
    )
    most_moved = 2 * F.count("size") >= F.count("log_return")
    daily_turbulence = (
        normalized_returns.unionByName(closes.select("date"), allowMissingColumns=True)
        .groupBy("date")
        .agg(
            F.count("size").alias("moving_currencies"),
            F.when(most_moved, F.median("size")).alias("turbulence"),
        )
    )
    schema = "date date, regime string, turbulent_probability double, turbulence double, moving_currencies bigint"
    return daily_turbulence.groupBy().applyInPandas(_label_regimes, schema)


def _fit_garch(history: pd.DataFrame) -> pd.DataFrame:
    squared_returns = history.sort_values("date")["log_return"].to_numpy() ** 2
    alpha, beta = np.mgrid[0:100, 0:100].reshape(2, -1) / 100
    is_stationary = alpha + beta <= _MAX_PERSISTENCE
    alpha = alpha[is_stationary]
    beta = beta[is_stationary]
    omega = squared_returns.mean() * (1 - alpha - beta)
    variance = np.full_like(alpha, squared_returns.mean())
    loss = np.zeros_like(alpha)
    for squared_return in squared_returns:
        loss += squared_return / variance + np.log(variance)
        variance = omega + alpha * squared_return + beta * variance
    best_idx = loss.argmin()
    fit = {
        "currency_code": history["currency_code"].iat[0],
        "return_count": len(squared_returns),
        "mean_square": squared_returns.mean(),
        "alpha": alpha[best_idx],
        "beta": beta[best_idx],
        "loss": loss[best_idx] / len(squared_returns),
        "next_volatility": np.sqrt(variance[best_idx]),
    }
    return pd.DataFrame([fit])


def _label_regimes(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    log_turbulence = np.log(days["turbulence"].astype(float))
    is_weekend = days["date"].map(lambda day: day.weekday() >= 5)
    baseline = log_turbulence.dropna().groupby(is_weekend).transform("median")
    probability = _turbulent_probability(
        (log_turbulence - baseline).reindex(days.index).to_numpy()
    )
    return days.assign(
        regime=np.where(probability > 0.5, "turbulent", "calm"),
        turbulent_probability=probability,
    )


def _turbulent_probability(series: np.ndarray) -> np.ndarray:
    """Return each day's turbulent-state probability, using Baum-Welch with two equal-variance Gaussian states.

    NaN marks a missing observation. The log posterior is non-decreasing and bounded, so the fit always converges.
    """
    is_observed = ~np.isnan(series)
    if len(np.unique(series[is_observed].round(9))) < 2:
        return np.zeros(len(series))
    obs = series[is_observed, None]
    means = obs.mean() + obs.std() * np.array([-1, 1])
    variance = obs.var()
    smoothed_counts = _PRIOR_MOVES
    log_posterior = -np.inf
    gain = np.inf
    while gain > _MIN_GAIN:
        variance = max(variance, _MIN_VARIANCE)
        transitions = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        emission_nll = (
            np.nan_to_num((series[:, None] - means) ** 2 / variance + np.log(variance))
            / 2
        )
        min_nll = emission_nll.min(axis=1, keepdims=True)
        gamma, counts, log_likelihood = _forward_backward(
            np.exp(min_nll - emission_nll), transitions
        )
        previous = log_posterior
        log_posterior = (
            log_likelihood - min_nll.sum() + (_PRIOR_MOVES * np.log(transitions)).sum()
        )
        gain = log_posterior - previous
        means = (gamma[is_observed] * obs).sum(axis=0) / gamma[is_observed].sum(axis=0)
        variance = (gamma[is_observed] * (obs - means) ** 2).sum() / is_observed.sum()
        smoothed_counts = counts + _PRIOR_MOVES
    return gamma[:, means.argmax()]


def _forward_backward(
    evidence: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the daily state probabilities (gamma), the expected transition counts and the log-likelihood."""
    forward = evidence.copy()
    backward = np.ones_like(evidence)
    log_likelihood = 0.0
    for day in range(1, len(evidence)):
        forward[day] *= forward[day - 1] @ transitions
        log_likelihood += np.log(forward[day].sum())
        forward[day] /= forward[day].sum()
        backward[-day - 1] = transitions @ (evidence[-day] * backward[-day])
        backward[-day - 1] /= backward[-day - 1].sum()
    gamma = forward * backward
    xi = forward[:-1, :, None] * transitions * (evidence * backward)[1:, None, :]
    expected_counts = (xi / xi.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return gamma / gamma.sum(axis=1, keepdims=True), expected_counts, log_likelihood
