"""Tests for training, persisting, tuning and comparing segment classifiers."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, configured, to_pandas
from tests.quick_learners import FAST_LEARNERS, FailingLearner
from tests.shops import make_separable_rfm_rows, create_rfm_df
from tillroll.concurrency import map_concurrently
from tillroll.operators.classification import (
    AllModelsFailedError,
    Classifier,
    build_importance_table,
    train_all,
)
from tillroll.operators.learners import LEARNERS, LogisticRegressionLearner, TrainingSet
from tillroll.operators.scaling import standardise
from tillroll.partitioning import ROWS_PER_TASK_SETTING
from tillroll.schema import RFM_FEATURES
from tillroll.sources.tables import OutputFolder


@pytest.fixture(scope="module")
def planted(spark):
    """Return three well-separated segments with non-contiguous labels and a constant frequency feature."""
    return standardise(
        create_rfm_df(spark, make_separable_rfm_rows(60, (7, -2, 40))).withColumn(
            "frequency", F.lit(1)
        )
    )


@pytest.fixture(scope="module")
def trained(planted):
    training_set = TrainingSet.of(planted.where("customer_id % 3 > 0"), "segment_no")
    return train_all({**FAST_LEARNERS, "broken": FailingLearner()}, training_set)


def test_failing_model_is_reported_and_skipped(trained):
    models, failures = trained
    assert list(models) == list(FAST_LEARNERS) and failures == {
        "broken": "ArithmeticError: made-up failure"
    }


def test_raises_if_all_models_fail(planted):
    with pytest.raises(AllModelsFailedError, match="a: .*b: "):
        train_all(
            {"a": FailingLearner(), "b": FailingLearner()},
            TrainingSet.of(planted, "segment_no"),
        )


def test_models_predict_held_out_customers_and_round_trip_through_save_and_load(
    spark, planted, trained, tmp_path
):
    test_df = planted.where("customer_id % 3 = 0")
    folder = OutputFolder(spark, str(tmp_path))

    def check_model(name: str) -> None:
        predictions = to_pandas(trained[0][name].predict(test_df), "customer_id")
        assert (predictions.predicted == predictions.segment_no).mean() >= 0.95, name
        assert predictions.confidence.between(1 / 3, 1).all(), name
        trained[0][name].save(folder, name)
        assert predictions.equals(
            to_pandas(Classifier.load(folder, name).predict(test_df), "customer_id")
        ), name

    map_concurrently(spark, check_model, FAST_LEARNERS)


def test_constant_feature_has_zero_importance(spark, trained):
    importances = to_pandas(
        build_importance_table(spark, trained[0]), "model_name", "place"
    )
    assert (
        importances[importances.feature == "frequency"][
            ["importance", "place"]
        ].values.tolist()
        == [[0, 3]] * 5
    )
    np.testing.assert_allclose(
        importances.groupby("model_name").importance.sum().drop("logistic_regression"),
        1,
    )


@pytest.mark.parametrize(("numbers", "expected"), [((), None), ((4,), 4)])
def test_skips_training_with_fewer_than_two_classes(
    spark, planted, tmp_path, numbers, expected
):
    training_set = TrainingSet.of(
        standardise(create_rfm_df(spark, make_separable_rfm_rows(3, numbers))),
        "segment_no",
    )
    folder = OutputFolder(spark, str(tmp_path))
    Classifier.train(FailingLearner(), training_set).save(folder)
    classifier = Classifier.load(folder)
    assert {row.predicted for row in classifier.predict(planted).collect()} == {
        expected
    }
    assert build_importance_table(spark, {"model": classifier}).isEmpty()


@pytest.mark.parametrize("name", ["random_forest", "boosted_stochastic"])
def test_stochastic_learners_are_independent_of_partitioning_on_noisy_labels(
    planted, name
):
    noisy_df = planted.withColumn("segment_no", F.pmod(F.hash("customer_id"), F.lit(2)))
    input_dfs = (noisy_df, noisy_df.repartition(5))
    models = [
        Classifier.train(FAST_LEARNERS[name], TrainingSet.of(df, "segment_no"))
        for df in input_dfs
    ]
    assert_same_rows(*(classifier.predict(noisy_df) for classifier in models))


@pytest.mark.parametrize("numbers", [(0, 1), (0, 1, 2)])
def test_logistic_regression_converges_to_regularised_optimum(spark, numbers):
    scaled_df = standardise(create_rfm_df(spark, make_separable_rfm_rows(15, numbers)))
    scaled_pdf = to_pandas(scaled_df, "customer_id")
    inputs = np.c_[np.ones(len(scaled_pdf)), scaled_pdf[list(RFM_FEATURES)]]
    targets = np.eye(len(numbers))[scaled_pdf.segment_no]
    weights = np.zeros((4, len(numbers)))
    for _ in range(5000):
        exp_logits = np.exp(inputs @ weights)
        loss_gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        weights -= 0.05 * (0.1 * loss_gradient + weights * np.c_[[0, 1, 1, 1]])
    classifier = Classifier.train(
        LogisticRegressionLearner(loss_weight=0.1),
        TrainingSet.of(scaled_df, "segment_no"),
    )
    np.testing.assert_allclose(
        classifier.importances(), np.abs(weights[1:]).mean(axis=1), atol=0.002
    )


@pytest.mark.parametrize("customers", [15_000, 32_768, 32_769, 120_000])
def test_trees_learn_top_one_percent_class_at_any_dataset_size(spark, customers):
    # The minority class starts eight standard deviations above the mean of a long-tailed distribution.
    scaled_df = spark.range(customers).selectExpr(
        "string(id) AS customer_id",
        "randn(1) AS recency_z",
        "randn(2) AS frequency_z",
        f"0.8 * pow((id + 1) / {customers}, -0.5) AS monetary_z",
        f"int(id < {customers // 100}) AS segment_no",
    )
    tree_learners = {
        name: learner
        for name, learner in FAST_LEARNERS.items()
        if name != "logistic_regression"
    }
    models, failures = train_all(tree_learners, TrainingSet.of(scaled_df, "segment_no"))
    assert not failures
    for name, classifier in models.items():
        positive_rate_by_class = dict(
            classifier.predict(scaled_df)
            .groupBy("segment_no")
            .avg("predicted")
            .collect()
        )
        assert (
            positive_rate_by_class[1] > 0.8 and positive_rate_by_class[0] < 0.003
        ), name


def test_supports_large_number_of_classes(spark):
    scaled_df = spark.range(505).selectExpr(
        "string(id) AS customer_id",
        *(f"double(id % 101) AS {name}" for name in RFM_FEATURES),
        "int(id % 101) AS no",
    )
    learners = {
        "logistic": LogisticRegressionLearner(max_iterations=2),
        "forest": FAST_LEARNERS["random_forest"],
        "boosted": replace(LEARNERS["gradient_boosting"], trees=1, max_depth=2),
    }
    models, failures = train_all(learners, TrainingSet.of(scaled_df, "no"))
    assert not failures and len(models["logistic"].classes) == 101
    assert all(
        models[name].predict(scaled_df).where("predicted != no").isEmpty()
        for name in ("forest", "boosted")
    )


def test_sample_is_capped_and_partition_count_scales_with_row_count(spark, planted):
    with configured(spark, {ROWS_PER_TASK_SETTING: "20"}):
        training_set = TrainingSet.of(planted, "segment_no")
        sample_df = training_set.sample(50)
    assert (training_set.size, training_set.rows.rdd.getNumPartitions()) == (180, 9)
    assert (sample_df.count(), sample_df.rdd.getNumPartitions()) == (50, 3)
