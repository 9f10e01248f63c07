"""Forecast many daily time series in parallel, each with its own additive trend and seasonality model.

Lines are first aggregated per series and day, so a series' size depends on its date range rather than its line count.
A pandas UDF fits each series once and returns a row of coefficients; dates and predictions are Spark expressions.
"""

from collections.abc import Iterable, Sequence
from statistics import NormalDist

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import additive_fit
from tillroll.operators.series import get_max_date
from tillroll.partitioning import repartition_for_row_count
from tillroll.schema import require_columns
from tillroll.settings import HORIZON_DAYS, validate_count, validate_fraction

INTERVAL_WIDTH = 0.95
REPORT_DAYS = 30
BACKTEST_CUTOFFS = 3
PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
COMPONENT_COLUMNS = ("trend", "weekly", "yearly")

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(additive_fit)


def fit_series(
    observed_df: DataFrame, end_date: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one model row per series, fitted from its first day through ``end_date`` with missing days treated as 0.

    ``observed_df`` must have at most one row per series and day. ``end_date`` may depend on ``group_cols``.
    """
    require_columns(observed_df, *group_cols, "ds", "y")
    series_df = (
        observed_df.where(F.col("ds") <= end_date)
        .groupBy(*group_cols)
        .agg(
            F.min("ds").alias("first_day"),
            F.sum("y").alias("history_total"),
            F.collect_list(F.struct("ds", F.col("y").cast("double").alias("y"))).alias(
                "days"
            ),
        )
        .where(F.col("first_day").isNotNull())
        .withColumn("history_days", F.datediff(end_date, "first_day") + 1)
    )
    fit_udf = F.pandas_udf(
        additive_fit.fit_batch,
        ", ".join(f"{name} double" for name in additive_fit.COEFFICIENTS),
    )
    day_offsets = F.transform("days.ds", lambda day: F.datediff(day, "first_day"))
    fitted_df = series_df.withColumn(
        "model", fit_udf("history_days", day_offsets, "days.y")
    )
    return fitted_df.select(
        *group_cols, "first_day", "history_days", "history_total", "model.*"
    )


def predict(
    models_df: DataFrame,
    group_cols: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    with_history: bool = True,
    interval_width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Predict ``yhat``, its components, ``deviation`` and interval for ``horizon`` days and optionally the history."""
    validate_count("horizon", horizon, 1)
    validate_fraction("interval_width", interval_width)
    history_days = F.col("history_days")
    day_no = F.col("day_no")
    day_offsets = F.sequence(
        F.lit(0) if with_history else history_days, history_days + horizon - 1
    )
    days_ahead = F.greatest(day_no - history_days + 1, F.lit(0))
    stddev = F.sqrt(F.col("noise_variance") + F.col("drift") * F.pow(days_ahead, 3))
    # Non-nullable terms need no null checks, which keeps the generated code small enough for the JVM to compile.
    models_df = models_df.fillna(
        0.0,
        [*additive_fit.WAVES, *additive_fit.CHANGEPOINTS, *additive_fit.SLOPE_CHANGES],
    )
    components_df = models_df.withColumn("day_no", F.explode(day_offsets)).select(
        *group_cols,
        F.date_add("first_day", day_no).alias("ds"),
        (days_ahead > 0).alias("is_future"),
        "history_days",
        "history_total",
        _trend().alias("trend"),
        *(_seasonality(name).alias(name) for name in additive_fit.SEASONALITIES),
        stddev.alias("deviation"),
    )
    yhat = F.col("trend") + F.col("weekly") + F.col("yearly")
    margin = F.col("deviation") * NormalDist().inv_cdf((1 + interval_width) / 2)
    return components_df.withColumns(
        {"yhat": yhat, "yhat_lower": yhat - margin, "yhat_upper": yhat + margin}
    )


def forecast(
    observed_df: DataFrame,
    group_cols: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    shown: Sequence[str] = PREDICTION_COLUMNS,
) -> DataFrame:
    """Forecast every series from a common end date; return the ``shown`` columns and the actual ``y`` on past days."""
    predictions_df = predict(
        fit_series(observed_df, get_max_date(observed_df), group_cols),
        group_cols,
        horizon,
    )
    y = F.when(~F.col("is_future"), F.coalesce("y", F.lit(0)))
    return predictions_df.join(observed_df, [*group_cols, "ds"], "left").select(
        *group_cols, "ds", "is_future", y.alias("y"), *shown
    )


def get_last_days(forecast_df: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Return the last ``days`` predictions of a single series, ordered by date."""
    return (
        forecast_df.orderBy(F.desc("ds"))
        .limit(days)
        .orderBy("ds")
        .select("ds", *PREDICTION_COLUMNS)
    )


def backtest(
    observed_df: DataFrame,
    group_cols: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    cutoffs: int = BACKTEST_CUTOFFS,
) -> DataFrame:
    """Forecast from cutoffs 1, 2, ... horizons before the last day and compare the daily predictions with actuals.

    A cutoff is skipped for any series with fewer than two days of history at that date.
    """
    validate_count("cutoffs", cutoffs, 1)
    end_date = get_max_date(observed_df)
    fold_keys = [*group_cols, "cutoff"]
    cutoff_dates = F.array(
        *(F.date_sub(end_date, horizon * fold) for fold in range(1, cutoffs + 1))
    )
    # Repartition by series before the explode so that rows are shuffled once rather than once per cutoff.
    partitioned_df = (
        repartition_for_row_count(
            observed_df, observed_df.count() * cutoffs, *group_cols
        )
        if group_cols
        else observed_df
    )
    models_df = fit_series(
        partitioned_df.withColumn("cutoff", F.explode(cutoff_dates)),
        F.col("cutoff"),
        fold_keys,
    )
    predictions_df = predict(
        models_df.where(F.col("history_days") > 1),
        fold_keys,
        horizon,
        with_history=False,
    )
    y = F.coalesce(F.col("y").cast("double"), F.lit(0.0))
    actuals_df = observed_df.where(F.col("ds") > F.array_min(cutoff_dates))
    return predictions_df.join(actuals_df, [*group_cols, "ds"], "left").select(
        *fold_keys,
        "ds",
        y.alias("y"),
        *PREDICTION_COLUMNS,
        F.abs(y - F.col("yhat")).alias("abs_error"),
        y.between(F.col("yhat_lower"), F.col("yhat_upper")).alias("covered"),
    )


def compute_backtest_metrics(backtest_df: DataFrame, group_col: str) -> DataFrame:
    """Compute MAE, RMSE, bias and interval coverage from ``backtest`` output, grouped by ``group_col``."""
    return backtest_df.groupBy(group_col).agg(
        F.count("*").alias("days"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.sqrt(F.avg(F.pow("abs_error", 2))).alias("rms_error"),
        F.avg(F.col("yhat") - F.col("y")).alias("bias"),
        F.avg(F.col("covered").cast("int")).alias("coverage"),
    )


def _trend() -> Column:
    pairs = zip(additive_fit.SLOPE_CHANGES, additive_fit.CHANGEPOINTS, strict=True)
    hinge_terms = _sum_terms(
        f"{slope_change} * greatest(day_no - {changepoint}, 0)"
        for slope_change, changepoint in pairs
    )
    return F.col("level") + F.col("slope") * F.col("day_no") + hinge_terms


def _seasonality(name: str) -> Column:
    fourier_specs = additive_fit.WAVES.items()
    terms = (
        f"{coef} * {trig_fn}({angular_freq}D * day_no)"
        for coef, (seasonality, trig_fn, angular_freq) in fourier_specs
        if seasonality == name
    )
    return F.when(F.col("level").isNotNull(), _sum_terms(terms))


def _sum_terms(terms: Iterable[str]) -> Column:
    return F.expr(" + ".join(terms))
