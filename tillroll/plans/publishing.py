"""Writers for analyses with multiple output tables, shared by the individual jobs and the full analysis."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import as_doubles
from tillroll.operators import (
    classification,
    customer_value,
    evaluation,
    forecasting,
    segments,
)
from tillroll.operators.learners import LEARNERS, Learner, TrainingSet
from tillroll.operators.sampling import train_test_split, filter_split
from tillroll.operators.scaling import RfmScaler
from tillroll.operators.scoring import SegmentScorer
from tillroll.sources.tables import OutputFolder, create_small_dataframe
from tillroll.sources.uploads import IngestResult
from tillroll.workspace import checkpoint

MAX_LOGGED_REJECTS = 20

logger = logging.getLogger(__name__)


def publish_quarantine(quarantine: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write rejected files and records to ``quarantine`` and log up to ``MAX_LOGGED_REJECTS`` of them."""
    written_df = folder.write("quarantine", quarantine)
    for reject in (
        written_df.select("file_name", "error_text")
        .orderBy("file_name")
        .take(MAX_LOGGED_REJECTS)
    ):
        logger.warning("set aside from %s: %s", reject.file_name, reject.error_text)
    return written_df


def publish_ingest(
    ingest: IngestResult, folder: OutputFolder, strict: bool
) -> DataFrame:
    """Write ``raw_lines`` and ``quarantine``. In strict mode, any reject fails the job before either is written."""
    if strict:
        ingest.halt_on_rejects()
    publish_quarantine(ingest.quarantine, folder)
    return folder.write("raw_lines", ingest.lines)


def publish_segmentation(
    rfm: DataFrame, folder: OutputFolder, num_clusters: int
) -> DataFrame:
    """Cluster the customers; write ``customer_segmentation``, ``cluster_profiles``, ``scaler`` and ``centres``."""
    model = segments.SegmentModel.by_clustering(rfm, num_clusters)
    model.save(folder)
    segments_df = segments.build_segment_table(rfm, model)
    folder.write(
        "cluster_profiles",
        as_doubles(segments.compute_profiles(segments_df, "cluster_no")).orderBy(
            "cluster_no"
        ),
    )
    return folder.write("customer_segmentation", as_doubles(segments_df))


def publish_comparison(
    clustered_df: DataFrame,
    scaler: RfmScaler,
    folder: OutputFolder,
    test_fraction: float,
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Train the learners to predict ``cluster_no`` from the features, and rank them on held-out customers.

    Writes the leaderboard as ``classifier_comparison``, along with ``held_out_predictions``,
    ``confusion_matrices``, ``class_reports``, ``feature_importances`` and ``failed_models``. The top-ranked classifier
    is saved as ``best_model``, together with the feature scaler and the cluster names.
    """
    split_df = checkpoint(train_test_split(clustered_df, test_fraction))
    training_set = TrainingSet.of(filter_split(split_df, "train"), "cluster_no")
    classifiers, failures = classification.train_all(learners, training_set)
    predictions = classification.predict_with_each(
        classifiers, filter_split(split_df, "test"), "cluster_no"
    )
    group_cols = ["model_name"]
    outcomes = checkpoint(
        evaluation.count_outcomes(
            folder.write("held_out_predictions", predictions), group_cols
        )
    )

    folder.write_all(
        confusion_matrices=evaluation.build_confusion_matrix(outcomes, group_cols),
        class_reports=evaluation.build_classification_report(outcomes, group_cols),
        feature_importances=classification.build_importance_table(
            folder.spark, classifiers
        ),
        failed_models=create_small_dataframe(
            folder.spark, failures.items(), "model_name string, error_text string"
        ),
    )
    leaderboard = evaluation.build_leaderboard(outcomes)
    train_rows = F.lit(training_set.size).cast("long").alias("train_rows")
    leaderboard = folder.write(
        "classifier_comparison",
        leaderboard.select("model_name", train_rows, *leaderboard.columns[1:]),
    )
    best_model_name = (
        leaderboard.agg(F.min_by("model_name", "place")).first()[0]
        if training_set.size
        else None
    )
    best_model = classifiers[best_model_name or min(classifiers)]
    SegmentScorer(
        best_model_name,
        best_model,
        scaler,
        segments.assign_segment_names(split_df, "cluster_no"),
    ).save(folder)
    return leaderboard


def publish_forecast(
    observed_df: DataFrame, folder: OutputFolder, horizon: int
) -> DataFrame:
    """Forecast one series; write ``sales_forecast``, ``forecast_components`` and a 30-day ``forecast_report``."""
    output_cols = (*forecasting.PREDICTION_COLUMNS, *forecasting.COMPONENT_COLUMNS)
    forecast_df = checkpoint(
        as_doubles(
            forecasting.forecast(observed_df, horizon=horizon, shown=output_cols)
        )
    )
    folder.write_all(
        sales_forecast=forecast_df.drop(*forecasting.COMPONENT_COLUMNS),
        forecast_components=forecast_df.select(
            "ds", "is_future", *forecasting.COMPONENT_COLUMNS, "yhat"
        ),
        forecast_report=forecasting.get_last_days(forecast_df),
    )
    return folder.read("sales_forecast")


def publish_lifetime_values(clv_df: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write customer lifetime values (CLV) to ``lifetime_values`` and return their summary."""
    return customer_value.summarise_clv(folder.write("lifetime_values", clv_df))
