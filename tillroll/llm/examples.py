"""Label validation, holdout splitting and training set sampling for document classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.settings import validate_count
from tillroll.workspace import stage

NUM_FOLDS = 5


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set reserved for classifier evaluation."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % NUM_FOLDS == 0


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the highest valid ``label`` for each ``doc_id``. Values other than 0 and 1 are ignored."""
    label = F.col("label").try_cast("int")
    valid_df = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max(label).alias("label"))


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Take a stratified sample of at most ``max_rows`` document ids, up to half from each class.

    Return ``doc_id``, ``text``, ``label``, ``draw`` (a random sort key) and ``weight`` (the inverse sampling rate of
    the class). Ids are sampled by a seeded hash before any text is read. The sample is bounded, so it is broadcast to
    avoid shuffling the texts. All rows that share a sampled id are returned.
    """
    validate_count("max_training_rows", max_rows, 2)
    labelled_df = get_valid_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    hashed_df = stage(labelled_df).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    class_counts = dict(hashed_df.groupBy("label").count().collect())
    max_per_class = max_rows // 2

    def sample_class(label: int) -> DataFrame:
        weight = F.lit(max(class_counts.get(label, 0) / max_per_class, 1.0))
        return (
            hashed_df.filter(F.col("label") == label)
            .orderBy("draw")
            .limit(max_per_class)
            .withColumn("weight", weight)
        )

    return docs.select("doc_id", "text").join(
        F.broadcast(stage(sample_class(0).union(sample_class(1)))), "doc_id"
    )


def compute_prior_correction(
    eligible_examples: pa.Table, fitted_labels: np.ndarray
) -> float:
    """Return the log-odds offset that calibrates a model to the true class ratio (King and Zeng, 2001).

    ``eligible_examples`` has the ``label`` and ``weight`` of the examples eligible for training, and ``fitted_labels``
    has the labels of those actually used. The offset is 0 if both classes were sampled at the same rate, or if either
    class is missing.
    """
    class_counts = np.bincount(fitted_labels, minlength=2)
    if not class_counts.all():
        return 0.0
    sampling_rates = class_counts / np.bincount(
        eligible_examples["label"].to_numpy(), eligible_examples["weight"].to_numpy()
    )
    return float(np.log(sampling_rates[0] / sampling_rates[1]))
