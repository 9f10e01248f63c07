"""Jobs that evaluate the classifiers of past trials from their logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import evaluation
from tillroll.sources.tables import read_table

TRIAL_MODEL = ("run_no", "model_name")


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for every trial and model."""
    return evaluation.build_confusion_matrix(
        _load_outcome_counts(spark, data_dir), TRIAL_MODEL
    )


def model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, and their averages, for every trial and model."""
    return evaluation.build_classification_report(
        _load_outcome_counts(spark, data_dir), TRIAL_MODEL
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models of each trial by weighted F1 and flag the best."""
    return evaluation.build_leaderboard(
        _load_outcome_counts(spark, data_dir), within=["run_no"]
    )


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    # Deduplicate first: retried writes leave exact duplicate rows in the log.
    return evaluation.count_outcomes(
        read_table(spark, data_dir, "prediction_log").distinct(), TRIAL_MODEL
    )
