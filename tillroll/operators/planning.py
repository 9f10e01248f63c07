"""Forecast-based planning: stock levels per product and hourly order volumes for staffing."""

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_where
from tillroll.functions.dates import invoice_day, weekday_no
from tillroll.operators import forecasting
from tillroll.operators.cleaning import filter_dated_lines, filter_purchases
from tillroll.operators.series import get_max_date
from tillroll.schema import UNKNOWN_CODE, require_columns
from tillroll.settings import HORIZON_DAYS, validate_fraction
from tillroll.workspace import checkpoint, stage

SERVICE_LEVEL = 0.95
# A year in whole weeks, so that weekdays line up.
YEAR_DAYS = 364


def compute_stock_levels(
    daily_units_df: DataFrame,
    horizon: int = HORIZON_DAYS,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Compute the stock each product needs to meet demand over the horizon with probability ``service_level``.

    Each product is also backtested on the most recent horizon and on the upcoming horizon one year earlier. Safety
    stock is the product's standard deviation times the factor that would have covered ``service_level`` of products
    in those backtests. This accounts for skewed demand, trend errors, and seasonality missing from new products'
    history. Errors are assumed to be normally distributed only when there is no backtest data.
    """
    validate_fraction("service_level", service_level)
    end_date = get_max_date(daily_units_df)
    cutoffs = F.array_distinct(
        F.array(
            *(
                F.date_sub(end_date, offset)
                for offset in (0, horizon, max(horizon, YEAR_DAYS))
            )
        )
    )
    forecasts_df = stage(
        _forecast_horizon_demand(
            daily_units_df.withColumn("cutoff", F.explode(cutoffs)), horizon
        )
    )

    standardised_error = F.try_divide(
        F.col("sold_units") - F.col("expected_units"), "deviation"
    )
    error_quantile = (
        forecasts_df.filter(F.col("cutoff") < end_date)
        .agg(F.percentile_approx(standardised_error, service_level))
        .first()[0]
    )
    safety_factor = max(
        (
            NormalDist().inv_cdf(service_level)
            if error_quantile is None
            else error_quantile
        ),
        0.0,
    )
    safety_stock = safety_factor * F.col("deviation")
    return forecasts_df.filter(F.col("cutoff") == end_date).select(
        "description",
        "history_days",
        "expected_units",
        safety_stock.alias("safety_units"),
        F.round(F.col("expected_units") + safety_stock)
        .cast("long")
        .alias("stock_units"),
    )


def forecast_hourly_orders(lines: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast hourly orders over the horizon, with the upper prediction bound as ``busy_orders``.

    Daily forecasts are allocated to hours using the historical distribution for the same weekday. An hour of the week
    with no past orders gets 0. An order is an invoice with a known number, timestamped at its first purchase line.
    """
    require_columns(lines, "invoice_no")
    invoiced_df = filter_dated_lines(filter_purchases(lines)).filter(
        F.col("invoice_no") != UNKNOWN_CODE
    )
    orders_df = invoiced_df.groupBy("invoice_no").agg(
        F.min("invoice_date").alias("invoice_date")
    )
    hourly_df = checkpoint(
        orders_df.groupBy(
            invoice_day(), F.hour("invoice_date").alias("hour_no")
        ).count()
    )

    models = forecasting.fit_series(
        hourly_df.groupBy("ds").agg(F.sum("count").alias("y")), get_max_date(hourly_df)
    )
    daily_forecast_df = forecasting.predict(
        models, horizon=horizon, with_history=False
    ).withColumn("weekday_no", weekday_no("ds"))
    weekly_profile_df = hourly_df.groupBy(weekday_no("ds"), "hour_no").agg(
        F.sum("count").alias("orders")
    )
    shares_df = weekly_profile_df.withColumn(
        "share",
        F.col("orders") / F.sum("orders").over(Window.partitionBy("weekday_no")),
    )
    forecast_hours_df = daily_forecast_df.withColumn(
        "hour_no", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    return (
        forecast_hours_df.join(shares_df, ["weekday_no", "hour_no"], "left")
        .fillna(0, "share")
        .select(
            "ds",
            "hour_no",
            *(
                (
                    F.when(F.col(forecast_col) < 0, 0.0).otherwise(F.col(forecast_col))
                    * F.col("share")
                ).alias(output_col)
                for forecast_col, output_col in (
                    ("yhat", "expected_orders"),
                    ("yhat_upper", "busy_orders"),
                )
            ),
        )
    )


def _forecast_horizon_demand(daily_units_df: DataFrame, horizon: int) -> DataFrame:
    """Return expected units, their standard deviation and actual units per product for the horizon after each ``cutoff``.

    Trends fitted on a few days are unstable, so a product with up to one horizon of history is expected to repeat
    its sales to date. The model's weight then rises linearly, reaching 1 at three horizons of history. The deviation
    includes the estimation error of the rate, whose variance is four times larger at the end of a fitted line.
    """
    group_cols = ["description", "cutoff"]
    y = F.col("y").cast("double")
    daily_forecast_df = forecasting.predict(
        forecasting.fit_series(daily_units_df, F.col("cutoff"), group_cols),
        group_cols,
        horizon,
        with_history=False,
    )
    forecast_df = daily_forecast_df.groupBy(*group_cols, "history_days").agg(
        F.greatest(F.sum("yhat"), F.lit(0.0)).alias("own_units"),
        F.coalesce(F.sqrt(F.sum(F.pow("deviation", 2))), F.lit(0.0)).alias(
            "own_deviation"
        ),
    )
    days_ahead = F.datediff("ds", "cutoff")
    actuals_df = daily_units_df.groupBy(*group_cols).agg(
        sum_where(days_ahead <= 0, y).alias("total"),
        sum_where(days_ahead <= 0, y * y).alias("squares"),
        sum_where(days_ahead.between(1, horizon), y).alias("sold_units"),
    )
    span_days = F.greatest("history_days", F.lit(horizon))
    model_weight = F.least((span_days - horizon) / (2 * horizon), F.lit(1.0))
    daily_rate = F.col("total") / span_days
    baseline_stddev = F.sqrt(
        horizon * F.greatest(F.col("squares") / span_days - daily_rate**2, F.lit(0.0))
    )
    blended_stddev = (
        model_weight * F.col("own_deviation") + (1 - model_weight) * baseline_stddev
    )
    return forecast_df.join(actuals_df, group_cols).select(
        *group_cols,
        "history_days",
        "sold_units",
        (
            model_weight * F.col("own_units")
            + (1 - model_weight) * daily_rate * horizon
        ).alias("expected_units"),
        (
            blended_stddev * F.sqrt(1 + (1 + 3 * model_weight) * horizon / span_days)
        ).alias("deviation"),
    )
