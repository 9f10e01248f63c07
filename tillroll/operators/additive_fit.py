"""Fit forecast model coefficients for a batch of daily time series inside a Spark task.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise-linear trend plus Fourier series for
weekly and yearly seasonality, with a Laplace prior that shrinks most slope changes to zero.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
# Scale of the prior on slope changes, with time and values both normalised to at most 1.
CHANGE_PRIOR = 0.05
# (period in days, Fourier order, minimum history span in days) for each seasonality, shortest period first.
SEASONALITIES = {"weekly": (7.0, 3, 14), "yearly": (365.25, 10, 730)}
REWEIGHTINGS = 30

# Model columns. Slopes are per day, and terms without enough history to fit have a weight of 0.
CHANGEPOINTS = [f"changepoint_{i}" for i in range(MAX_CHANGEPOINTS)]
SLOPE_CHANGES = [f"slope_change_{i}" for i in range(MAX_CHANGEPOINTS)]
WAVES = {
    f"{season}_{trig_name}_{harmonic}": (
        season,
        trig_name,
        2 * np.pi * harmonic / period,
    )
    for season, (period, fourier_order, _) in SEASONALITIES.items()
    for harmonic in range(1, fourier_order + 1)
    for trig_name in ("sin", "cos")
}
COEFFICIENTS = [
    "level",
    "slope",
    *WAVES,
    *CHANGEPOINTS,
    *SLOPE_CHANGES,
    "noise_variance",
    "drift",
]


class _Regressions(NamedTuple):
    """Least-squares fits of linear trend and seasonality, with the residual statistics needed to fit the hinge terms.

    Every field has one row per series.
    """

    weights: np.ndarray
    squared_error: np.ndarray
    prior_scale: np.ndarray
    changepoints: np.ndarray
    hinge_weights: np.ndarray
    hinge_gram: np.ndarray
    hinge_overlap: np.ndarray
    spare_days: np.ndarray


def fit_batch(
    lengths: pd.Series, day_numbers: pd.Series, values: pd.Series
) -> pd.DataFrame:
    """Fit the model and return one row of ``COEFFICIENTS`` per series. Single-day series get nulls.

    Each series is given in sparse form: its length in days, zero-based day indices and their values. Other days are 0.
    """
    coefficients = np.full((len(lengths), len(COEFFICIENTS)), np.nan)
    indices_by_length = {
        length: indices
        for length, indices in lengths.groupby(lengths).indices.items()
        if length > 1
    }
    if not indices_by_length:
        return pd.DataFrame(coefficients, columns=COEFFICIENTS)

    fourier_terms = np.array(
        [
            getattr(np, trig_name)(angular_freq * np.arange(max(indices_by_length)))
            for _, trig_name, angular_freq in WAVES.values()
        ]
    )
    group_fits = []
    for length, indices in indices_by_length.items():
        series = np.zeros((len(indices), length))
        for row, series_index in enumerate(indices):
            series[row, day_numbers.iat[series_index]] = values.iat[series_index]
        group_fits.append(_project_out_trend_and_seasonality(series, fourier_terms))

    fits = _Regressions(*map(np.concatenate, zip(*group_fits, strict=True)))
    slope_changes, noise_variance = _estimate_slope_changes(fits)
    weights = fits.weights - np.einsum("sc,scw->sw", slope_changes, fits.hinge_weights)
    row_indices = np.concatenate(list(indices_by_length.values()))
    drift = _estimate_trend_variance(
        fits.changepoints, slope_changes, lengths.to_numpy()[row_indices]
    )
    coefficients[row_indices] = np.c_[
        weights, fits.changepoints, slope_changes, noise_variance, drift
    ]
    return pd.DataFrame(coefficients, columns=COEFFICIENTS)


def _project_out_trend_and_seasonality(
    series: np.ndarray, fourier_terms: np.ndarray
) -> _Regressions:
    """Project the unpenalised linear trend and seasonality out of equal-length series and their hinge features."""
    num_series, length = series.shape
    days, span = np.arange(length), length - 1
    last_candidate = int(CHANGEPOINT_RANGE * length) - 1
    evenly_spaced = np.linspace(
        0, last_candidate, min(MAX_CHANGEPOINTS, last_candidate) + 1
    )[1:].round()
    changepoints = np.pad(evenly_spaced, (0, MAX_CHANGEPOINTS - len(evenly_spaced)))
    hinges = np.maximum(days - changepoints[:, None], 0) * (changepoints[:, None] > 0)

    num_seasonal_terms = sum(
        2 * fourier_order
        for _, fourier_order, min_span in SEASONALITIES.values()
        if span >= min_span
    )
    features = np.vstack(
        [np.ones(length), days, fourier_terms[:num_seasonal_terms, :length]]
    )
    targets = np.vstack([series, hinges])
    weights = np.linalg.solve(features @ features.T, features @ targets.T).T
    series_residuals, hinge_residuals = np.split(
        targets - weights @ features, [num_series]
    )
    weights = np.pad(weights, [(0, 0), (0, len(fourier_terms) - num_seasonal_terms)])

    def broadcast_to_batch(value) -> np.ndarray:
        return np.broadcast_to(value, (num_series, *np.shape(value)))

    return _Regressions(
        weights=weights[:num_series],
        squared_error=np.square(series_residuals).sum(axis=1),
        prior_scale=CHANGE_PRIOR * np.abs(series).max(axis=1, keepdims=True) / span,
        changepoints=broadcast_to_batch(changepoints),
        hinge_weights=broadcast_to_batch(weights[num_series:]),
        hinge_gram=broadcast_to_batch(hinge_residuals @ hinge_residuals.T),
        hinge_overlap=series_residuals @ hinge_residuals.T,
        spare_days=broadcast_to_batch(max(length - len(features), 1)),
    )


def _estimate_slope_changes(fits: _Regressions) -> tuple[np.ndarray, np.ndarray]:
    """Estimate slope changes under the Laplace prior, and noise variance, by iteratively reweighted ridge regression."""
    gram = fits.hinge_gram
    cross_products = fits.hinge_overlap
    identity = np.eye(MAX_CHANGEPOINTS)
    scale = np.where(fits.prior_scale > 0, fits.prior_scale, 1)
    slope_changes = np.broadcast_to(scale, cross_products.shape)
    noise_variance = fits.squared_error / fits.spare_days
    for _ in range(REWEIGHTINGS):
        # The lower bounds keep the system solvable when a series has no noise or a slope change has shrunk to 0.
        penalties = np.maximum(noise_variance[:, None], 1e-6 * scale**2) / (
            scale * np.maximum(np.abs(slope_changes), 1e-10 * scale)
        )
        slope_changes = np.linalg.solve(
            gram + penalties[:, :, None] * identity, cross_products[:, :, None]
        )[:, :, 0]
        explained = (
            (2 * cross_products - np.einsum("sc,scd->sd", slope_changes, gram))
            * slope_changes
        ).sum(axis=1)
        noise_variance = np.maximum(fits.squared_error - explained, 0) / fits.spare_days
    return slope_changes, noise_variance


def _estimate_trend_variance(
    changepoints: np.ndarray, slope_changes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Estimate the h^3 coefficient of trend variance, assuming slope changes keep their historical rate and magnitude.

    Laplace-distributed changes with scale b and arrival rate r give a variance of 2 r b^2 h^3 / 3 after h days.
    """
    num_changepoints = np.count_nonzero(changepoints, axis=1)
    rate = num_changepoints / (lengths - 1)
    scale = np.abs(slope_changes).sum(axis=1) / np.maximum(num_changepoints, 1)
    return 2 * rate * scale**2 / 3
