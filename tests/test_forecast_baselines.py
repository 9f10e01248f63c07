"""Test forecasts on the sample dataset against a least-squares baseline with a linear trend and the same seasonality."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import to_pandas
from tillroll.operators.products import aggregate_daily_units
from tillroll.plans import forecasts, inputs, sales


def fit_least_squares(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the baseline and return its in-sample fitted values and 30-day forecast."""
    day_index = np.arange(len(history) + 30)
    span_days = len(history) - 1
    frequencies = [n / 7 for n in range(1, 4)] * (span_days >= 14) + [
        n / 365.25 for n in range(1, 11)
    ] * (span_days >= 730)
    angles = 2 * np.pi * np.outer(day_index, frequencies)
    design_matrix = np.c_[
        np.ones(len(day_index)), day_index, np.sin(angles), np.cos(angles)
    ]
    return tuple(
        np.split(
            design_matrix @ np.linalg.lstsq(design_matrix[:-30], history)[0], [-30]
        )
    )


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def assert_forecast_fit_and_intervals(series: pd.DataFrame) -> None:
    history = series[~series.is_future]
    interval_width = (
        (series.yhat_upper - series.yhat_lower).groupby(series.is_future).mean()
    )
    rmse = rms(history.y - history.yhat)
    assert (
        rmse
        <= 1.05 * rms(history.y - fit_least_squares(history.y.to_numpy())[0])
        + 0.001 * history.y.abs().max()
    )
    assert (
        interval_width[False] == pytest.approx(3.92 * rmse, rel=0.25)
        and interval_width[True] >= 0.9 * interval_width[False]
    )


def test_sales_forecast_fit_and_intervals(spark, larger_shop):
    assert_forecast_fit_and_intervals(
        to_pandas(forecasts.sales_forecast(spark, larger_shop), "ds")
    )


def test_country_forecast_fit_and_intervals_with_at_least_100_days_of_history(
    spark, larger_shop
):
    forecast_pdf = to_pandas(forecasts.forecast_by_country(spark, larger_shop), "ds")
    eligible_series = [
        series for _, series in forecast_pdf.groupby("country") if len(series) >= 130
    ]
    assert len(eligible_series) > 10
    for series in eligible_series:
        assert_forecast_fit_and_intervals(series)


def test_backtest_rmse_is_within_baseline_tolerance(spark, larger_shop):
    daily_pdf = to_pandas(sales.daily_sales(spark, larger_shop), "ds")
    backtest_pdf = to_pandas(forecasts.forecast_backtest(spark, larger_shop), "ds")
    baseline = np.concatenate(
        [
            fit_least_squares(daily_pdf.y[daily_pdf.ds <= cutoff].to_numpy())[1]
            for cutoff in backtest_pdf.cutoff.unique()
        ]
    )
    assert len(backtest_pdf) == 90 and rms(
        backtest_pdf.y - backtest_pdf.yhat
    ) <= 1.25 * rms(backtest_pdf.y - baseline)


def test_product_demand_forecasts_are_close_to_baseline(spark, larger_shop):
    sales_pdf = to_pandas(
        aggregate_daily_units(inputs.load_cleaned_lines(spark, larger_shop)), "ds"
    )
    units_pdf = sales_pdf.astype({"y": float}).pivot(
        index="ds", columns="description", values="y"
    )
    units_pdf = units_pdf.reindex(
        pd.date_range(sales_pdf.ds.min(), sales_pdf.ds.max()).date
    ).fillna(0)
    within_tolerance, totals = [], []
    for product, forecast_pdf in to_pandas(
        forecasts.product_demand_forecast(spark, larger_shop), "ds"
    ).groupby("description"):
        history = np.trim_zeros(units_pdf[product].to_numpy(), "f")
        if len(history) >= 100:
            fitted, baseline = fit_least_squares(history)
            within_tolerance.append(
                rms(forecast_pdf.yhat - baseline) <= rms(history - fitted)
            )
            totals += [(forecast_pdf.yhat.sum(), baseline.sum())] * (
                len(history) >= 900
            )
    forecast_total, baseline_total = np.sum(totals, axis=0)
    assert (
        np.mean(within_tolerance) >= 0.9
        and len(totals) > 100
        and forecast_total == pytest.approx(baseline_total, rel=0.4)
    )
