"""Churn and spend predictions for each customer over the next 90 days.

Both models use out-of-time validation, with the last 90 days held out. A model is trained on customer snapshots taken
180 days before the end of the data, labelled with the following 90 days, and then scores snapshots taken 90 days before
the end. The training label window is capped at half of the available history, so it is shorter for a new shop. Two
synthetic customers are added as a prior so that the fit is well defined however few real customers there are.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import as_doubles, sum_where
from tillroll.functions.dates import invoice_day
from tillroll.operators.cleaning import filter_dated_lines, filter_purchases
from tillroll.operators.sales import aggregate_revenue
from tillroll.operators.series import get_max_date
from tillroll.partitioning import repartition_deterministically
from tillroll.settings import validate_count
from tillroll.sources.tables import create_small_dataframe
from tillroll.workspace import checkpoint, stage

OUTLOOK_DAYS = 90
YEAR_DAYS = 365
INACTIVITY_HALF_LIFE_DAYS = 180
# Maximum difference between the mean churn probability and the churn rate of the last full period.
MAX_RATE_CHANGE = 0.09

# Lower and upper coefficient bounds for each log-transformed feature: inactivity always increases churn risk, and
# purchases never do.
_CHURN_WEIGHTS = {
    "days_silent": (0.25, math.inf),
    "days_known": (0.0, math.inf),
    "buying_days": (-math.inf, 0.0),
    "buying_days_last_year": (-math.inf, 0.0),
}


class _CustomerSnapshots(NamedTuple):
    """Customer snapshots at the training cutoff (``past``) and the scoring cutoff ``period`` days later (``present``)."""

    past: DataFrame
    present: DataFrame
    a_whole_period_ago: DataFrame
    period: int
    spend_per_buying_day: float

    def fit(self, stages: list, synthetic_rows: list[tuple], schema: str) -> list:
        prior_df = create_small_dataframe(
            self.past.sparkSession, synthetic_rows, schema
        )
        train_df = self.past.unionByName(prior_df, allowMissingColumns=True)
        return (
            Pipeline(stages=stages)
            .fit(
                repartition_deterministically(
                    train_df, train_df.count(), "customer_id", *prior_df.columns
                )
            )
            .stages
        )


def predict_churn(
    lines: DataFrame, days: int = OUTLOOK_DAYS
) -> tuple[DataFrame, PipelineModel]:
    """Return each customer's ``churn_probability`` and actual ``churned`` label, along with the logistic model.

    A training window shorter than ``days`` mislabels infrequent buyers as churned, so the odds and all coefficients
    except inactivity are scaled down in proportion to its length. The log-odds are then shifted by the smallest
    constant that keeps the mean probability within ``MAX_RATE_CHANGE`` of the last full period's churn rate, if any.
    """
    snapshots = _build_snapshots(lines, days)
    lower_bounds, upper_bounds = (
        Matrices.dense(1, len(bounds), bounds)
        for bounds in zip(*_CHURN_WEIGHTS.values(), strict=True)
    )
    stages = [
        _add_columns(
            "double(churned) AS label",
            *(f"log1p({name}) AS log_{name}" for name in _CHURN_WEIGHTS),
        ),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _CHURN_WEIGHTS], outputCol="features"
        ),
        LogisticRegression(
            regParam=1e-3,
            lowerBoundsOnCoefficients=lower_bounds,
            upperBoundsOnCoefficients=upper_bounds,
        ),
    ]
    synthetic_rows = [(0, 1, 2, 2, False), (days, days, 1, 1, True)]
    schema = "".join(f"{name} int, " for name in _CHURN_WEIGHTS) + "churned boolean"
    logistic_model = snapshots.fit(stages, synthetic_rows, schema)[-1]

    period_ratio = snapshots.period / days
    means = (
        snapshots.past.agg(
            *(F.avg(F.log1p(name)).alias(name) for name in _CHURN_WEIGHTS)
        )
        .fillna(0)
        .first()
    )
    terms = (
        f"{weight if name == 'days_silent' else period_ratio * weight}D * (log1p({name}) - {means[name]}D)"
        for name, weight in zip(
            _CHURN_WEIGHTS, logistic_model.coefficients, strict=True
        )
    )
    centred_intercept = (
        logistic_model.intercept
        + logistic_model.coefficients.dot(list(means))
        + math.log(period_ratio)
    )
    log_odds_stage = _add_columns(
        f"{' + '.join(terms)} + {centred_intercept}D AS log_odds"
    )
    previous_rate = snapshots.a_whole_period_ago.agg(
        F.avg(F.col("churned").cast("int"))
    ).first()[0]
    shift = (
        0.0
        if previous_rate is None
        else _find_calibration_shift(
            previous_rate, log_odds_stage.transform(snapshots.present)
        )
    )
    model = PipelineModel(
        [
            log_odds_stage,
            _add_columns(f"1 / (1 + exp(-(log_odds + {shift}D))) AS churn_probability"),
        ]
    )
    predictions_df = model.transform(snapshots.present)
    return (
        predictions_df.select(
            "customer_id", "days_silent", "churned", "churn_probability"
        ),
        model,
    )


def predict_spend(
    lines: DataFrame, days: int = OUTLOOK_DAYS
) -> tuple[DataFrame, PipelineModel]:
    """Return each customer's ``predicted_spend``, previous spend and actual spend, along with the model.

    Expected spend is linear in historical spend rates. This shrinks each rate towards the shop mean to the extent
    that past rates were unreliable, and extrapolates to wholesale accounts without blowing up as a log link would.
    Large customers have higher variance and get lower weights. Spend is skewed, so the prediction is adjusted towards
    the median, which is below the mean by at least a sixth of the spend per purchase day.
    """
    snapshots = _build_snapshots(lines, days)
    baseline_rate = float(
        f"{snapshots.past.agg(F.avg('pace')).first()[0] or snapshots.spend_per_buying_day:.6e}"
    )
    stages = [
        _add_columns(
            f"pace * pow(0.5, days_silent / {INACTIVITY_HALF_LIFE_DAYS}) AS faded_pace",
            f"1 / (pace + {baseline_rate}D) AS weight",
        ),
        VectorAssembler(
            inputCols=["recent_pace", "pace_last_year", "pace", "faded_pace"],
            outputCol="features",
        ),
        LinearRegression(
            labelCol="next_pace", weightCol="weight", regParam=0.01 * baseline_rate
        ),
        _add_columns("greatest(prediction, 0) AS mean"),
        _add_columns(
            f"mean * mean / (mean + {snapshots.spend_per_buying_day / 6}D) AS predicted_spend"
        ),
    ]
    synthetic_rows = [
        (0, *[rate] * 4) for rate in (baseline_rate / 2, baseline_rate * 2)
    ]
    schema = "days_silent int, recent_pace double, pace_last_year double, pace double, next_pace double"
    model = PipelineModel(snapshots.fit(stages, synthetic_rows, schema))
    predictions_df = model.transform(snapshots.present)
    return (
        predictions_df.select(
            "customer_id", "previous_spend", "actual_spend", "predicted_spend"
        ),
        model,
    )


def build_snapshot_at_cutoff(
    daily_spend_df: DataFrame,
    cutoff: Column,
    history_days: int,
    label_days: int,
    days: int,
) -> DataFrame:
    """Aggregate daily spend into customer features as of ``cutoff`` and labels for the next ``label_days`` days.

    The pace columns are spend rates per ``days`` days. Unlike totals, they do not grow merely because the cutoff is
    later or the shop's history (``history_days`` at the cutoff) is longer.
    """
    days_ago = F.datediff(cutoff, "ds")
    is_observed = days_ago >= 0
    snapshot_df = daily_spend_df.groupBy("customer_id").agg(
        F.min(F.when(is_observed, days_ago)).alias("days_silent"),
        F.max(F.when(is_observed, days_ago)).alias("days_known"),
        F.count_if(is_observed).alias("buying_days"),
        F.count_if(days_ago.between(0, YEAR_DAYS - 1)).alias("buying_days_last_year"),
        sum_where(is_observed, "total_sales").alias("lifetime_spend"),
        sum_where(days_ago.between(0, YEAR_DAYS - 1), "total_sales").alias(
            "spend_last_year"
        ),
        sum_where(days_ago.between(0, days - 1), "total_sales").alias("previous_spend"),
        sum_where(days_ago.between(-label_days, -1), "total_sales").alias(
            "actual_spend"
        ),
    )
    recent_days = max(1, min(days, history_days))
    days_covered = F.greatest(F.col("days_known") + 1, F.lit(recent_days))
    return as_doubles(snapshot_df.filter(F.col("buying_days") > 0)).withColumns(
        {
            "pace": F.col("lifetime_spend") * days / days_covered,
            "pace_last_year": F.col("spend_last_year")
            * days
            / F.least(days_covered, F.lit(YEAR_DAYS)),
            "recent_pace": F.col("previous_spend") * days / recent_days,
            "next_pace": F.col("actual_spend") * days / label_days,
            "churned": F.col("actual_spend") == 0,
        }
    )


def _build_snapshots(lines: DataFrame, days: int) -> _CustomerSnapshots:
    validate_count("days", days, 1)
    daily_spend_df = stage(
        aggregate_revenue(
            filter_dated_lines(filter_purchases(lines)), "customer_id", invoice_day()
        )
    )
    cutoff = F.date_sub(get_max_date(daily_spend_df), days)
    history_df = daily_spend_df.filter(F.col("ds") <= cutoff)
    summary_df = history_df.agg(
        (F.datediff(cutoff, F.min("ds")) + 1).alias("age"),
        F.avg("total_sales").alias("spend"),
    )
    history_days, spend_per_buying_day = summary_df.fillna(1).first()
    label_days = max(1, min(days, history_days // 2))

    def build_earlier_snapshot(offset_days: int) -> DataFrame:
        return build_snapshot_at_cutoff(
            daily_spend_df,
            F.date_sub(cutoff, offset_days),
            history_days - offset_days,
            offset_days,
            days,
        )

    scoring_df = checkpoint(
        build_snapshot_at_cutoff(daily_spend_df, cutoff, history_days, days, days)
    )
    return _CustomerSnapshots(
        checkpoint(build_earlier_snapshot(label_days)),
        scoring_df,
        build_earlier_snapshot(days),
        label_days,
        float(spend_per_buying_day),
    )


def _find_calibration_shift(target_rate: float, scored_df: DataFrame) -> float:
    """Find the smallest ``log_odds`` shift that brings the mean probability near ``target_rate``, using a histogram."""
    log_odds, customer_counts = np.array(
        sorted(scored_df.groupBy(F.round("log_odds", 2)).count().collect())
    ).T
    shifts = np.arange(-1000, 1001) / 50
    means = np.array(
        [
            np.average(1 + np.tanh((log_odds + shift) / 2), weights=customer_counts) / 2
            for shift in shifts
        ]
    )
    excess_error = np.maximum(np.abs(means - target_rate) - MAX_RATE_CHANGE, 0)
    return float(shifts[np.lexsort([np.abs(shifts), excess_error])[0]])


def _add_columns(*expressions: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")
