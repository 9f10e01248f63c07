"""Jobs that forecast daily revenue and demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import as_doubles
from tillroll.operators import forecasting, planning
from tillroll.operators.products import aggregate_daily_units
from tillroll.operators.sales import aggregate_trading_day_revenue
from tillroll.operators.series import get_max_date, fill_date_gaps
from tillroll.plans.inputs import load_cleaned_lines
from tillroll.plans.publishing import publish_forecast
from tillroll.settings import HORIZON_DAYS, validate_count
from tillroll.sources.tables import OutputFolder


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast total daily revenue with 95% prediction intervals, and write the table and a summary report."""
    validate_count("horizon", horizon, 1)
    return publish_forecast(
        _load_daily_revenue(spark, data_dir), OutputFolder(spark, output_dir), horizon
    )


def forecast_components(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Decompose the revenue forecast into trend, weekly and yearly components."""
    daily_revenue = _load_daily_revenue(spark, data_dir)
    predictions = forecasting.predict(
        forecasting.fit_series(daily_revenue, get_max_date(daily_revenue)),
        horizon=horizon,
    )
    return predictions.select("ds", "is_future", *forecasting.COMPONENT_COLUMNS, "yhat")


def forecast_backtest(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest the revenue forecast against daily actuals from three historical cutoffs."""
    return forecasting.backtest(_load_daily_revenue(spark, data_dir), horizon=horizon)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Report forecast error, bias and prediction interval coverage for each backtest cutoff."""
    return forecasting.compute_backtest_metrics(
        forecast_backtest(spark, data_dir, horizon), "cutoff"
    )


def forecast_calendar(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build a gap-filled daily revenue series for each country, extended through the forecast horizon."""
    validate_count("horizon", horizon, 1)
    daily_revenue = _load_daily_revenue(spark, data_dir, "country")
    return _drop_null_countries(
        fill_date_gaps(daily_revenue, get_max_date(daily_revenue), ["country"], horizon)
    )


def forecast_by_country(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily revenue with one model per country and write the result."""
    forecasts = forecasting.forecast(
        _load_daily_revenue(spark, data_dir, "country"), ["country"], horizon
    )
    return OutputFolder(spark, output_dir).write(
        "country_forecasts", _drop_null_countries(forecasts)
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily unit demand with one model per product and write the result for inventory planning."""
    daily_units = aggregate_daily_units(load_cleaned_lines(spark, data_dir))
    by = ["description"]
    models = forecasting.fit_series(daily_units, get_max_date(daily_units), by)
    demand = forecasting.predict(models, by, horizon, with_history=False).select(
        *by,
        "ds",
        "history_days",
        F.col("history_total").cast("double").alias("history_units"),
        *forecasting.PREDICTION_COLUMNS
    )
    return OutputFolder(spark, output_dir).write("demand_forecasts", demand)


def demand_forecast_accuracy(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest the demand forecasts from three historical cutoffs and report accuracy metrics per product."""
    backtest = forecasting.backtest(
        aggregate_daily_units(load_cleaned_lines(spark, data_dir)),
        ["description"],
        horizon,
    )
    return forecasting.compute_backtest_metrics(backtest, "description")


def stock_plan(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON_DAYS,
    service_level: float = planning.SERVICE_LEVEL,
) -> DataFrame:
    """Compute each product's required stock level for the forecast horizon, including safety stock."""
    return planning.compute_stock_levels(
        aggregate_daily_units(load_cleaned_lines(spark, data_dir)),
        horizon,
        service_level,
    )


def staffing_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast hourly order volume over the horizon for shift planning."""
    return planning.forecast_hourly_orders(load_cleaned_lines(spark, data_dir), horizon)


def _load_daily_revenue(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return aggregate_trading_day_revenue(load_cleaned_lines(spark, data_dir), by)


def _drop_null_countries(series: DataFrame) -> DataFrame:
    """Drop the null-country series. Applied last, so its lines still count towards the calendar's end date."""
    return as_doubles(series.filter(F.col("country").isNotNull()))
