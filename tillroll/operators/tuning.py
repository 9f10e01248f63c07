"""Classifier hyperparameter tuning with k-fold cross-validation."""

from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.concurrency import map_concurrently
from tillroll.operators.classification import Classifier
from tillroll.operators.evaluation import count_outcomes, compute_model_scores
from tillroll.operators.learners import (
    RandomForestLearner,
    Learner,
    LogisticRegressionLearner,
    TrainingSet,
)
from tillroll.operators.sampling import assign_folds
from tillroll.sources.tables import create_small_dataframe
from tillroll.workspace import checkpoint

FOLDS = 3

# A candidate is identified by its model name and the value of the single hyperparameter tuned for that model.
Candidate = tuple[str, float]
CANDIDATES: dict[Candidate, Learner] = {
    **{
        ("logistic_regression", weight): LogisticRegressionLearner(loss_weight=weight)
        for weight in (0.01, 0.1, 1.0, 10.0)
    },
    **{
        ("random_forest", float(depth)): RandomForestLearner(max_depth=depth, groves=1)
        for depth in (4, 8)
    },
}


def score_folds(
    customers: DataFrame,
    label_col: str,
    candidates: Mapping[Candidate, Learner] = CANDIDATES,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Evaluate each candidate on each fold after training on the others. All candidates use the same folds."""
    spark = customers.sparkSession
    folds_df = checkpoint(
        assign_folds(customers, num_folds).withColumnRenamed(label_col, "actual")
    )
    training_sets = map_concurrently(
        spark,
        lambda fold: TrainingSet.of(
            folds_df.filter(F.col("fold_no") != fold), "actual"
        ),
        range(num_folds),
    )

    def run_trial(trial: tuple[Candidate, int]) -> DataFrame:
        (model_name, param_value), fold = trial
        classifier = Classifier.train(
            candidates[model_name, param_value], training_sets[fold]
        )
        counts = count_outcomes(
            classifier.predict(folds_df.filter(F.col("fold_no") == fold)), ["fold_no"]
        )
        return checkpoint(
            counts.withColumns(
                {"model_name": F.lit(model_name), "setting": F.lit(param_value)}
            )
        )

    trial_results = map_concurrently(
        spark, run_trial, product(candidates, range(num_folds))
    )
    return compute_model_scores(
        reduce(DataFrame.unionByName, trial_results),
        ["model_name", "setting", "fold_no"],
    )


def rank_candidates(
    fold_scores: DataFrame, candidates: Mapping[Candidate, Learner] = CANDIDATES
) -> DataFrame:
    """Return each candidate's ``mean_f1`` across folds and its rank (``place``); unscored candidates rank last."""
    grid = create_small_dataframe(
        fold_scores.sparkSession, candidates, "model_name string, setting double"
    )
    # Sum in sorted order, so that candidates with the same scores tie exactly despite floating-point rounding.
    total = F.aggregate(
        F.sort_array(F.collect_list("weighted_f1")),
        F.lit(0.0),
        lambda acc, score: acc + score,
    )
    means = fold_scores.groupBy("model_name", "setting").agg(
        (total / F.count("*")).alias("mean_f1")
    )
    rank_window = Window.orderBy(F.desc("mean_f1"), "model_name", "setting")
    return grid.join(means, ["model_name", "setting"], "left").withColumn(
        "place", F.row_number().over(rank_window)
    )
