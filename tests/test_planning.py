"""Test stock and staffing plans on synthetic datasets with known future demand."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_pandas
from tests.shops import make_line, write_tables
from tillroll.concurrency import map_concurrently
from tillroll.operators.planning import compute_stock_levels
from tillroll.operators.products import aggregate_daily_units
from tillroll.plans import forecasts
from tillroll.plans.inputs import load_cleaned_lines
from tillroll.sources.tables import create_small_dataframe

MONDAY = datetime(2024, 1, 1)


def test_stock_meets_target_service_level_on_holdout_demand(spark):
    demand = np.random.default_rng(0).poisson(6, (200, 430))
    rows = [
        (str(product_id), MONDAY.date() + timedelta(day), float(y))
        for (product_id, day), y in np.ndenumerate(demand[:, :400])
    ]
    plan_pdf = to_pandas(
        compute_stock_levels(
            create_small_dataframe(spark, rows, "description string, ds date, y double")
        ),
        "description",
    )
    holdout_demand = demand[plan_pdf.description.astype(int), 400:].sum(axis=1)
    assert plan_pdf.expected_units.mean() == pytest.approx(180, rel=0.02)
    assert (plan_pdf.stock_units >= holdout_demand).mean() == pytest.approx(
        0.95, abs=0.03
    )


def test_stock_meets_service_level_on_sample_holdout_months_including_november(
    spark, samples
):
    units_df = aggregate_daily_units(load_cleaned_lines(spark, str(samples / "sf0.1")))
    units_pdf = to_pandas(units_df, "ds")
    end_date = units_pdf.ds.max()

    def compute_service_level(cutoff: date) -> float:
        plan_pdf = to_pandas(
            compute_stock_levels(units_df.where(F.col("ds") <= cutoff)), "description"
        ).set_index("description")
        demand = (
            units_pdf[
                (units_pdf.ds > cutoff) & (units_pdf.ds <= cutoff + timedelta(30))
            ]
            .groupby("description")
            .y.sum()
        )
        return (
            plan_pdf.stock_units >= demand.reindex(plan_pdf.index, fill_value=0)
        ).mean()

    cutoffs = [
        *(end_date - timedelta(days) for days in (30, 60, 90)),
        date(end_date.year - 1, 10, 31),
    ]
    assert map_concurrently(spark, compute_service_level, cutoffs) == pytest.approx(
        [0.95] * 4, abs=0.02
    )


def test_stock_plan_and_forecast_accuracy_for_steady_declining_and_new_products(
    spark, tmp_path
):
    lines = [
        make_line(product="Steady", quantity=2, at=MONDAY + timedelta(day))
        for day in range(100)
    ]
    lines += [
        make_line(product="Fading", quantity=100 - day, at=MONDAY + timedelta(day))
        for day in range(100)
    ]
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            *lines,
            make_line(product="New", at=MONDAY + timedelta(99)),
            make_line(at=None),
        ],
    )
    plan_pdf = to_pandas(
        forecasts.stock_plan(spark, data_dir), "description"
    ).set_index("description")
    assert plan_pdf.expected_units.to_dict() == pytest.approx(
        {"Steady": 60, "Fading": 0, "New": 1}
    )
    assert (
        plan_pdf.stock_units[["Steady", "Fading"]].tolist() == [60, 0]
        and plan_pdf.stock_units["New"] >= 1
    )
    accuracy_pdf = to_pandas(
        forecasts.demand_forecast_accuracy(spark, data_dir), "description"
    )
    assert accuracy_pdf[["description", "days"]].values.tolist() == [
        ["Fading", 90],
        ["Steady", 90],
    ]
    np.testing.assert_allclose(accuracy_pdf.rms_error, 0, atol=1e-6)


def test_orders_are_allocated_by_weekday_hourly_profile(spark, tmp_path):
    hours_by_weekday = {0: [9, 9, 9, 15], 5: [11]}
    lines = [
        make_line(f"{day}-{order}", product, at=MONDAY + timedelta(day, hours=hour))
        for day in range(57)
        for order, hour in enumerate(hours_by_weekday.get(day % 7, []))
        for product in ("Mug", "Lamp")
    ]
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            *lines,
            make_line("C1", quantity=-1),
            make_line(None),
            make_line(at=None),
        ],
    )
    forecast_pdf = to_pandas(
        forecasts.staffing_forecast(spark, data_dir, horizon=7), "ds", "hour_no"
    )
    saturday = date(2024, 3, 2)
    monday = date(2024, 3, 4)
    active_hours_pdf = forecast_pdf[forecast_pdf.expected_orders > 0]
    assert len(forecast_pdf) == 7 * 24
    assert active_hours_pdf[["ds", "hour_no"]].values.tolist() == [
        [saturday, 11],
        [monday, 9],
        [monday, 15],
    ]
    np.testing.assert_allclose(active_hours_pdf.expected_orders, [1, 3, 1], atol=1e-6)


def test_staffing_forecast_covers_every_hour_and_busy_orders_match_upper_bound(
    spark, tmp_path
):
    daily_orders = np.random.default_rng(0).poisson(36, 400)
    timestamps = [
        MONDAY + timedelta(day, hours=10)
        for day, count in enumerate(daily_orders)
        for _ in range(count)
    ]
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[
            make_line(str(i), at=timestamp) for i, timestamp in enumerate(timestamps)
        ],
    )
    forecast_pdf = to_pandas(
        forecasts.staffing_forecast(spark, data_dir), "ds", "hour_no"
    )
    assert len(forecast_pdf) == 720 and (
        forecast_pdf[forecast_pdf.hour_no != 10][["expected_orders", "busy_orders"]]
        == 0
    ).all(axis=None)
    assert forecast_pdf.busy_orders[forecast_pdf.hour_no == 10].mean() == pytest.approx(
        36 + 1.96 * 6, abs=2
    )
