"""Train, apply, persist and compare classifiers that predict a customer's segment from scaled RFM features."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import map_concurrently
from tillroll.functions.literals import array_literal
from tillroll.operators.learners import Learner, TrainingSet
from tillroll.schema import RFM_MEASURES
from tillroll.sources.tables import OutputFolder, create_small_dataframe
from tillroll.workspace import checkpoint

logger = logging.getLogger(__name__)


class AllModelsFailedError(RuntimeError):
    """Raised when every candidate classifier fails to train."""


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib pipeline and the mapping from its label indices to classes."""

    classes: tuple[int, ...]
    fitted: PipelineModel

    @classmethod
    def train(cls, learner: Learner, training_set: TrainingSet) -> "Classifier":
        """Fit a learner. With fewer than two classes, fitting is skipped and the pipeline is empty."""
        classifier = cls(
            training_set.classes,
            PipelineModel(
                learner.fit(training_set) if len(training_set.classes) > 1 else []
            ),
        )
        for index, model in enumerate(classifier._models()):
            model.setProbabilityCol(f"probability_{index}").setRawPredictionCol(
                ""
            ).setPredictionCol("")
        return classifier

    def predict(self, scaled_df: DataFrame) -> DataFrame:
        """Add the most probable class as ``predicted`` and its ``confidence``; both are null without any classes."""
        max_score = F.array_max("per_class")
        predicted = F.get(
            array_literal(list(self.classes), "int"),
            F.array_position("per_class", max_score).cast("int") - 1,
        )
        confidence = F.try_divide(
            max_score,
            F.aggregate("per_class", F.lit(0.0), lambda total, score: total + score),
        )
        scored_df = self.fitted.transform(scaled_df).withColumn(
            "per_class", self._class_scores()
        )
        return scored_df.select(
            *scaled_df.columns,
            predicted.alias("predicted"),
            confidence.alias("confidence"),
        )

    def importances(self) -> np.ndarray:
        """Return each feature's mean absolute coefficient (regression) or normalised impurity decrease (trees)."""
        models = self._models()
        if models and isinstance(models[0], LogisticRegressionModel):
            return np.abs(models[0].coefficientMatrix.toArray()).mean(axis=0)
        gains = sum(
            (model.featureImportances.toArray() for model in models),
            np.zeros(len(RFM_MEASURES)),
        )
        return gains / (gains.sum() or 1)

    def save(self, folder: OutputFolder, name: str = "model") -> None:
        """Save the classes and the pipeline under ``name``, overwriting any existing model with that name."""

        def save_to(path: str) -> None:
            self.fitted.save(f"{path}/fitted")
            create_small_dataframe(
                folder.spark, zip(self.classes), "class_no int"
            ).write.parquet(f"{path}/classes")

        folder.replace(name, save_to)

    @classmethod
    def load(cls, folder: OutputFolder, name: str = "model") -> "Classifier":
        """Load a classifier written by ``save``."""
        path = folder.location(name)
        classes = sorted(
            row.class_no
            for row in folder.spark.read.parquet(f"{path}/classes").collect()
        )
        return cls(tuple(classes), PipelineModel.load(f"{path}/fitted"))

    def _class_scores(self) -> Column:
        models = self._models()
        if not models:
            return array_literal([1.0] * len(self.classes), "double")
        probabilities = [vector_to_array(model.getProbabilityCol()) for model in models]
        if isinstance(models[0], GBTClassificationModel):
            return F.aggregate(
                F.array(*(pair[1] for pair in probabilities)),
                F.lit([1.0]),
                _decide_next_class,
            )
        return reduce(
            lambda acc, scores: F.zip_with(acc, scores, lambda x, y: x + y),
            probabilities,
        )

    def _models(self) -> list:
        return [
            stage
            for stage in self.fitted.stages
            if isinstance(stage, ProbabilisticClassificationModel)
        ]


def train_all(
    learners: Mapping[str, Learner], training_set: TrainingSet
) -> tuple[dict[str, Classifier], dict[str, str]]:
    """Train the learners concurrently and return the fitted classifiers and failure messages, both keyed by name."""
    failures = {}

    def try_train(name: str) -> Classifier | None:
        try:
            return Classifier.train(learners[name], training_set)
        except Exception as error:
            failures[name] = f"{type(error).__name__}: {error}"
            logger.warning(
                "skipping model %s, which failed with %s", name, failures[name]
            )
            return None

    results = map_concurrently(training_set.rows.sparkSession, try_train, learners)
    if len(failures) == len(learners):
        raise AllModelsFailedError(
            "; ".join(f"{name}: {error}" for name, error in sorted(failures.items()))
        )
    return {
        name: model
        for name, model in zip(learners, results, strict=True)
        if model is not None
    }, failures


def predict_with_each(
    classifiers: Mapping[str, Classifier], customers_df: DataFrame, label_col: str
) -> DataFrame:
    """Return one row per model and customer with the ``actual`` class from ``label_col`` and the ``predicted`` one."""

    def score_customers(name: str) -> DataFrame:
        scored_df = classifiers[name].predict(customers_df)
        # Checkpoint per model so that no task has to load all the models.
        return checkpoint(
            scored_df.select(
                F.lit(name).alias("model_name"),
                "customer_id",
                F.col(label_col).alias("actual"),
                "predicted",
            )
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(customers_df.sparkSession, score_customers, classifiers),
    )


def build_importance_table(
    spark: SparkSession, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Rank each model's features by descending importance, omitting models whose importances are all zero."""
    rows = []
    for name, classifier in classifiers.items():
        importances = dict(
            zip(RFM_MEASURES, classifier.importances().tolist(), strict=True)
        )
        if any(importances.values()):
            ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
            rows += [
                (name, feature, importance, rank)
                for rank, (feature, importance) in enumerate(ranked, 1)
            ]
    return create_small_dataframe(
        spark, rows, "model_name string, feature string, importance double, place int"
    )


def _decide_next_class(scores: Column, probability: Column) -> Column:
    """Split the last score, which covers all remaining classes, into scores for the next class and the rest.

    A class's score is the minimum probability along its chain of binary decisions. A product would shrink with every
    preceding class, even when each decision is confident.
    """
    remaining_score = F.element_at(scores, -1)
    split_scores = F.array(
        F.least(remaining_score, probability), F.least(remaining_score, 1 - probability)
    )
    return F.concat(F.slice(scores, 1, F.size(scores) - 1), split_scores)
