"""Trend and yearly seasonality model for weekly revenue (Taylor and Letham, 2018, "Forecasting at Scale").

Revenue is modelled as a piecewise-linear trend plus Fourier terms plus noise, fitted by MAP estimation.
Spark aggregates sales into one short array per series, bounded by the number of calendar weeks, and fits
the series in parallel. The fitted models form a DataFrame with one row per series, from which forecasts
are computed in Spark SQL.
"""

from collections.abc import Sequence
from datetime import date
from math import pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    cos,
    count,
    date_add,
    explode,
    greatest,
    lit,
    pandas_udf,
    sequence,
    sin,
    sort_array,
    struct,
    transform,
    unix_date,
    zip_with,
)

from tillroll.operators.sizing import spread
from tillroll.settings import HORIZON

# Seasonality cannot be separated from trend in shorter series, so they fall back to a mean forecast.
MIN_WEEKS = 60

# Model structure: trend changepoints over the early part of the history, and yearly Fourier terms.
CHANGEPOINTS, CHANGEPOINT_RANGE = 25, 0.8
HARMONICS, YEAR_DAYS = 10, 365.25

# Prior scales, for revenue divided by its maximum and time normalised to [0, 1].
CHANGE_SCALE = 0.1
TREND_SCALE = 5.0
SEASON_SCALE = 10.0
NOISE_SCALE = 0.5

# On Unix epoch day d, the trend is level + sum(slopes[j] * max(0, d - knots[j])).
_MODEL_SCHEMA = (
    "method string, level double, knots array<int>, slopes array<double>, "
    "sines array<double>, cosines array<double>, converged boolean"
)
_MODEL_COLUMNS = ("method", "level", "knots", "slopes", "sines", "cosines", "converged")
_MAX_STEPS = 500
_MIN_VARIANCE = 1e-10


def fit_seasonal(
    weekly_df: DataFrame,
    by: Sequence[str] = (),
    changepoint_scale: float = CHANGE_SCALE,
    max_steps: int = _MAX_STEPS,
) -> DataFrame:
    """Fit one model per series and return it with `history_weeks`, `last_week` and `method` (seasonal or mean).

    A fit that does not converge within `max_steps` has `converged` set to false and does not affect other series.
    """

    @pandas_udf(_MODEL_SCHEMA)
    def fit(days: pd.Series, revenues: pd.Series) -> pd.DataFrame:
        models = [
            _fit_series(*history, changepoint_scale, max_steps)
            for history in zip(days, revenues)
        ]
        return pd.DataFrame(models, columns=_MODEL_COLUMNS)

    observation = struct(
        unix_date("week_start").alias("day"),
        col("revenue").cast("double").alias("revenue"),
    )
    histories = weekly_df.groupBy(*by).agg(
        count("*").alias("history_weeks"),
        F.max("week_start").alias("last_week"),
        sort_array(collect_list(observation)).alias("weeks"),
    )
    histories = spread(histories, *by) if by else histories.where("history_weeks > 0")
    return histories.withColumn("model", fit("weeks.day", "weeks.revenue")).select(
        *by, "history_weeks", "last_week", "model.*"
    )


def seasonal_forecast(
    models: DataFrame, cutoff: date | None = None, horizon: int = HORIZON
) -> DataFrame:
    """Return `week_start`, `step` and a non-negative `forecast` for the next `horizon` weeks of each series.

    Forecasts start the week after `cutoff`, a Monday that defaults to each series' last week.
    """
    origin = col("last_week") if cutoff is None else lit(cutoff)
    day = unix_date("week_start")
    angle = day * (2 * pi / YEAR_DAYS)
    terms = concat(
        zip_with(
            "knots", "slopes", lambda knot, slope: slope * greatest(day - knot, lit(0))
        ),
        transform("sines", lambda weight, i: weight * sin(angle * (i + 1))),
        transform("cosines", lambda weight, i: weight * cos(angle * (i + 1))),
    )
    total = aggregate(terms, "level", lambda acc, term: acc + term)
    return (
        models.withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .withColumn("week_start", date_add(origin, col("step") * 7))
        .withColumn("forecast", greatest(total, lit(0.0)))
        .drop("last_week", *_MODEL_COLUMNS[1:])
    )


def _fit_series(
    days: np.ndarray, revenue: np.ndarray, changepoint_scale: float, max_steps: int
) -> tuple:
    if len(days) < MIN_WEEKS or revenue.min() == revenue.max():
        return "mean", revenue.mean(), [], [], [], [], True

    last_knot_index = int(len(days) * CHANGEPOINT_RANGE) - 1
    knots = days[np.linspace(0, last_knot_index, CHANGEPOINTS + 1).round().astype(int)]
    span_days = days[-1] - days[0]
    y_scale = np.abs(revenue).max()
    hinges = np.maximum(days[:, None] - knots, 0) / span_days
    angles = np.outer(days, np.arange(1, HARMONICS + 1)) * (2 * pi / YEAR_DAYS)
    basis = np.column_stack(
        [np.ones(len(days)), hinges[:, 0], np.sin(angles), np.cos(angles)]
    )
    precisions = np.repeat([TREND_SCALE**-2, SEASON_SCALE**-2], [2, 2 * HARMONICS])

    scaled_revenue = revenue / y_scale
    weights, deltas, converged = _fit_posterior_mode(
        basis, precisions, hinges[:, 1:], changepoint_scale, scaled_revenue, max_steps
    )
    slopes = np.append(weights[1], deltas) * y_scale / span_days
    sines, cosines = np.split(weights[2:] * y_scale, 2)
    return (
        "seasonal",
        weights[0] * y_scale,
        knots[slopes != 0],
        slopes[slopes != 0],
        sines,
        cosines,
        converged,
    )


def _fit_posterior_mode(
    basis: np.ndarray,
    precisions: np.ndarray,
    hinges: np.ndarray,
    changepoint_scale: float,
    y: np.ndarray,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the MAP weights for `basis` (normal priors) and `hinges` (Laplace priors), and a convergence flag.

    For a fixed noise variance, eliminating the basis weights leaves a small lasso problem; for fixed
    weights, the variance has a closed form. Alternating these updates moves the variance monotonically
    to the nearest mode, so the search runs from both ends of its range and keeps the better mode.
    """
    n, targets = len(y), np.column_stack([hinges, y])
    basis_gram = basis.T @ basis
    cross_gram = basis.T @ targets
    target_gram = targets.T @ targets

    def estimate_variance(rss: float) -> float:
        return max(
            2 * rss / (n + np.sqrt(n * n + 4 * rss / NOISE_SCALE**2)), _MIN_VARIANCE
        )

    def find_local_mode(variance: float) -> tuple[float, np.ndarray, np.ndarray, bool]:
        deltas = np.zeros(hinges.shape[1])
        for _ in range(max_steps):
            ridge_weights = np.linalg.solve(
                basis_gram + np.diag(variance * precisions), cross_gram
            )
            reduced_gram = target_gram - cross_gram.T @ ridge_weights
            deltas, lasso_converged = _solve_lasso(
                reduced_gram[:-1, :-1],
                reduced_gram[:-1, -1],
                variance / changepoint_scale,
                deltas,
            )
            weights = ridge_weights[:, -1] - ridge_weights[:, :-1] @ deltas
            rss = np.square(y - basis @ weights - hinges @ deltas).sum()
            prev_variance = variance
            variance = estimate_variance(rss)
            if (
                converged := lasso_converged
                and abs(variance - prev_variance) <= 1e-6 * variance
            ):
                break
        loss = n * np.log(variance) + rss / variance + variance / NOISE_SCALE**2
        penalty = precisions @ weights**2 + 2 * np.abs(deltas).sum() / changepoint_scale
        return loss + penalty, weights, deltas, bool(converged)

    min_rss = np.linalg.qr(np.column_stack([basis, targets]), mode="r")[-1, -1] ** 2
    modes = [find_local_mode(estimate_variance(rss)) for rss in (min_rss, y @ y)]
    return min(modes, key=lambda mode: mode[0])[1:]


def _solve_lasso(
    gram: np.ndarray, target: np.ndarray, penalty: float, x: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Minimise x'Gx / 2 - target'x + penalty |x| by active-set search from x. Return the solution and a convergence flag."""
    signs = np.sign(x)
    for _ in range(_MAX_STEPS):
        active = signs.nonzero()[0]
        candidate = np.zeros_like(x)
        candidate[active] = np.linalg.solve(
            gram[active][:, active], target[active] - penalty * signs[active]
        )
        if len(sign_flips := (candidate * signs < 0).nonzero()[0]):
            step_sizes = x[sign_flips] / (x[sign_flips] - candidate[sign_flips])
            x = x + step_sizes.min() * (candidate - x)
            signs[sign_flips[step_sizes.argmin()]] = 0
            continue
        x = candidate
        neg_gradient = np.where(signs == 0, target - gram @ x, 0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= penalty * (1 + 1e-9):
            return x, True
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return x, False
