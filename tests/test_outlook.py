"""Test churn and spend predictions on a 90-day holdout period."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_pandas
from tests.shops import create_cleaned_df, make_line
from tillroll.concurrency import map_concurrently
from tillroll.operators.cleaning import filter_dated_lines, filter_purchases
from tillroll.operators.outlook import predict_churn, predict_spend
from tillroll.plans import inputs


def compute_roc_auc(scores, labels) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize("predict", [predict_churn, predict_spend])
def test_holdout_data_does_not_leak_into_predictions(spark, sample_shop, predict):
    lines_df = filter_dated_lines(
        filter_purchases(inputs.load_cleaned_lines(spark, sample_shop))
    )
    age_days = F.datediff(
        F.lit(lines_df.agg(F.max("invoice_date")).first()[0].date()), "invoice_date"
    )
    full_result_df, filtered_result_df = (
        predict(df)[0] for df in (lines_df, lines_df.where(~age_days.between(1, 89)))
    )
    assert_same_rows(
        *(
            df.select("customer_id", df.columns[-1])
            for df in (full_result_df, filtered_result_df)
        )
    )


def test_window_boundaries_and_higher_churn_risk_for_inactive_customer(spark):
    purchases_by_age = [(1, 0), (1, 89), (1, 90), (1, 179), (1, 180), (2, 200), (3, 89)]
    end_date = datetime(2024, 12, 31, 23, 59)
    lines_df = create_cleaned_df(
        spark,
        [
            make_line(
                customer=customer_id, at=end_date - timedelta(age), quantity=age + 1
            )
            for customer_id, age in purchases_by_age
        ],
    )
    churn_pdf, spend_pdf = (
        to_pandas(predict(lines_df)[0], "customer_id")
        for predict in (predict_churn, predict_spend)
    )
    assert churn_pdf.values[:, :3].tolist() == [["1", 0, False], ["2", 110, True]]
    assert spend_pdf.values[:, :3].tolist() == [["1", 271.0, 91.0], ["2", 0.0, 0.0]]
    assert 0 < churn_pdf.churn_probability[0] < churn_pdf.churn_probability[1] < 1
    assert spend_pdf.predicted_spend.between(0, 1000).all()


def test_predictions_are_in_range_with_one_day_of_history(spark):
    lines_df = create_cleaned_df(
        spark, [make_line(at="2024-01-01"), make_line(at="2024-03-31")]
    )
    assert 0 < predict_churn(lines_df)[0].first().churn_probability < 1
    assert 0 < predict_spend(lines_df)[0].first().predicted_spend <= 90


def simulate_purchases(
    days: int, heterogeneity: float, churn_rate: float
) -> pd.DataFrame:
    """Simulate 1,500 customers with individual purchase rates. A ``churn_rate`` fraction stop buying on a random day."""
    rng = np.random.default_rng(days)
    purchase_rates, mean_spend = np.exp(
        rng.normal([[-2.7], [3]], heterogeneity, (2, 1500))
    )
    last_active_days = np.where(
        rng.random(1500) < churn_rate, rng.integers(days, size=1500), days
    )
    customer, day = np.nonzero(
        (rng.random((1500, days)) < purchase_rates[:, None])
        & (np.arange(days) <= last_active_days[:, None])
    )
    spend = (mean_spend[customer] * rng.uniform(0.5, 1.5, len(day))).round(2)
    return pd.DataFrame({"customer": customer, "age": days - 1 - day, "spend": spend})


@pytest.mark.parametrize("days", [120, 170, 200, 400])
@pytest.mark.parametrize(
    ("unevenness", "leaving"), [(0.0, 0.0), (0.0, 0.5), (0.8, 0.4)]
)
def test_models_are_no_worse_than_naive_baselines_across_history_lengths(
    spark, days, unevenness, leaving
):
    purchases_pdf = simulate_purchases(days, unevenness, leaving)
    end_date = datetime(2024, 12, 31)
    rows = [
        make_line(customer=customer_id, at=end_date - timedelta(age), price=spend)
        for customer_id, age, spend in purchases_pdf.itertuples(False)
    ]
    lines_df = create_cleaned_df(spark, rows)
    models = [predict_churn, predict_spend]
    churn_pdf, spend_pdf = map_concurrently(
        spark, lambda predict: to_pandas(predict(lines_df)[0], "customer_id"), models
    )
    assert len(churn_pdf) >= 1000 and churn_pdf.churn_probability.between(0, 1).all()
    if leaving:
        recency_auc = compute_roc_auc(churn_pdf.days_silent, churn_pdf.churned)
        assert (
            compute_roc_auc(churn_pdf.churn_probability, churn_pdf.churned)
            >= recency_auc - 0.04
        )
    if prior_customers := set(purchases_pdf.customer[purchases_pdf.age >= 180]):
        prior_churn_rate = len(
            prior_customers
            - set(purchases_pdf.customer[purchases_pdf.age.between(90, 179)])
        ) / len(prior_customers)
        assert churn_pdf.churn_probability.mean() == pytest.approx(
            prior_churn_rate, abs=0.1
        )

    spend_pdf = spend_pdf.drop(columns="customer_id").assign(
        everyone_alike=spend_pdf.previous_spend.mean()
    )
    mae = spend_pdf.sub(spend_pdf.actual_spend, axis=0).abs().mean()
    rank_correlation = spend_pdf.rank().corr().actual_spend
    assert spend_pdf.predicted_spend.between(0, 1e9).all()
    assert rank_correlation.predicted_spend >= rank_correlation.previous_spend - 0.1
    if (
        not (unevenness or leaving)
        and 1 < mae.predicted_spend / mae.everyone_alike < 1.002
    ):
        pytest.xfail(
            "where all customers are alike their mean is the truth, and any fit can lose to it by chance"
        )
    assert mae.predicted_spend <= mae.everyone_alike
