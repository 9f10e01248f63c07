"""Five MLlib estimator configurations for training a segment classifier.

Logistic regression uses the full training set. Tree ensembles need thousands of passes, and an unpruned tree grows with
the row count, so each tree learner is fitted on a seeded uniform sample of at most ``max_training_rows`` rows. This also
bounds the model, which is held on the driver and sent to every scoring task. Nothing else depends on the data size.
"""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import map_concurrently
from tillroll.functions.literals import array_literal
from tillroll.partitioning import repartition_deterministically
from tillroll.schema import RFM_FEATURES, require_columns
from tillroll.settings import SEED, validate_count

MAX_TRAINING_ROWS = 20_000
# Split thresholds are quantiles of the training data, so a class with 1% of customers spans several bins.
TREE_BINS = 256


@dataclass(frozen=True)
class TrainingSet:
    """RFM features with a ``label`` column holding the index of each row's class in ``classes``."""

    rows: DataFrame
    classes: tuple[int, ...]
    size: int

    @classmethod
    def of(cls, customers_df: DataFrame, target: str) -> "TrainingSet":
        """Build a training set from scaled customer features, using ``target`` as the class column."""
        require_columns(customers_df, "customer_id", *RFM_FEATURES, target)
        class_counts = dict(customers_df.groupBy(target).count().collect())
        classes = sorted(class_counts)
        row_count = sum(class_counts.values())
        label = F.array_position(array_literal(classes, "int"), F.col(target)) - 1
        # With the class count in the metadata, MLlib accepts any number of classes and keeps those missing from a sample.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        labelled_df = customers_df.select(
            "customer_id",
            *RFM_FEATURES,
            label.cast("double").alias("label", metadata=metadata),
        )
        return cls(
            repartition_deterministically(labelled_df, row_count, "customer_id"),
            tuple(classes),
            row_count,
        )

    def sample(self, max_rows: int) -> DataFrame:
        """Sample up to ``max_rows`` rows deterministically, taking the customer IDs with the lowest seeded hashes."""
        validate_count("max_training_rows", max_rows, 1)
        ordered_df = self.rows.orderBy(
            F.xxhash64(F.lit(SEED), F.lit("training"), "customer_id"), "customer_id"
        )
        return repartition_deterministically(
            ordered_df.limit(max_rows), min(self.size, max_rows), "customer_id"
        )


class Learner(Protocol):
    """Interface for training a classifier on two or more classes."""

    def fit(self, training: TrainingSet) -> list[Transformer]:
        """Return feature stages followed by models whose votes are summed, or by a boosted model per class but the last."""


@dataclass(frozen=True)
class LogisticRegressionLearner:
    """Multinomial regression that minimises ``loss_weight`` times the total log loss plus half the squared L2 norm."""

    loss_weight: float = 1.0
    max_iterations: int = 1000

    def fit(self, training: TrainingSet) -> list[Transformer]:
        estimator = LogisticRegression(
            family="multinomial",
            maxIter=self.max_iterations,
            regParam=1 / (self.loss_weight * training.size),
            standardization=False,
        )
        assembler = _assembler()
        return [assembler, estimator.fit(assembler.transform(training.rows))]


@dataclass(frozen=True)
class RandomForestLearner:
    """Random forest using bootstrap samples and one random feature per split. MLlib's maximum depth is 30.

    MLlib manages all nodes of a forest in one thread, so deep trees are trained concurrently as equal-sized sub-forests.
    """

    trees: int = 100
    max_depth: int = 30
    groves: int = 5
    max_training_rows: int = MAX_TRAINING_ROWS

    def fit(self, training: TrainingSet) -> list[Transformer]:
        assembler = _assembler()
        num_subforests = math.gcd(self.trees, self.groves)
        train_df = assembler.transform(training.sample(self.max_training_rows))

        def fit_subforest(index: int) -> Transformer:
            estimator = RandomForestClassifier(
                numTrees=self.trees // num_subforests,
                maxDepth=self.max_depth,
                featureSubsetStrategy="1",
                maxBins=TREE_BINS,
                # Avoid sending the whole sub-forest to the tasks again at every tree level.
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so consecutive seeds would share random sequences.
                seed=SEED + (index << 32),
            )
            return estimator.fit(train_df)

        return [
            assembler,
            *map_concurrently(
                train_df.sparkSession, fit_subforest, range(num_subforests)
            ),
        ]


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees, with ``row_share`` as the subsampling rate for each tree.

    MLlib only supports binary boosting, so each class is fitted against the classes after it, concurrently. This
    needs one ensemble fewer than one-vs-rest, and the later ensembles train on fewer rows.
    """

    max_depth: int
    learning_rate: float
    row_share: float = 1.0
    trees: int = 100
    max_training_rows: int = MAX_TRAINING_ROWS

    def fit(self, training: TrainingSet) -> list[Transformer]:
        assembler = _assembler()
        train_df = assembler.transform(training.sample(self.max_training_rows))

        def fit_binary_classifier(label: int) -> Transformer:
            estimator = GBTClassifier(
                maxIter=self.trees,
                maxDepth=self.max_depth,
                stepSize=self.learning_rate,
                subsamplingRate=self.row_share,
                maxBins=TREE_BINS,
                checkpointInterval=5,
                seed=SEED,
            )
            remaining_df = train_df.filter(F.col("label") >= label)
            return estimator.fit(
                remaining_df.withColumn(
                    "label", (F.col("label") == label).cast("double")
                )
            )

        labels = range(max(1, int(train_df.agg(F.max("label")).first()[0])))
        return [
            assembler,
            *map_concurrently(train_df.sparkSession, fit_binary_classifier, labels),
        ]


LEARNERS: dict[str, Learner] = {
    "logistic_regression": LogisticRegressionLearner(),
    "random_forest": RandomForestLearner(),
    "boosted_deep": GradientBoostingLearner(max_depth=6, learning_rate=0.3),
    "boosted_stochastic": GradientBoostingLearner(
        max_depth=6, learning_rate=0.1, row_share=0.8
    ),
    "gradient_boosting": GradientBoostingLearner(max_depth=3, learning_rate=0.1),
}


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="features")
