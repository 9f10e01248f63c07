"""Quality classification using gradient-boosted trees on document-level text statistics."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boosting import BoostingConfig, FlatTrees, fit_trees
from tillroll.llm.examples import compute_prior_correction, sample_training_examples
from tillroll.llm.text_statistics import compute_document_statistics
from tillroll.llm.texts import Texts, make_text_udf
from tillroll.settings import SEED

MAX_TRAINING_ROWS = 40_000
MIN_QUALITY_SCORE = 0.3

STATISTIC_NAMES = tuple(compute_document_statistics(Texts.of(pa.array([""]))))


def compute_statistics(text: Column | str) -> Column:
    """Return a struct of the statistics in ``STATISTIC_NAMES``, which are the classifier's only features."""

    def compute_batch(texts: Texts) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(values) for values in _extract_features(texts).T], STATISTIC_NAMES
        )

    return make_text_udf(
        compute_batch, ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    )(text)


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text is labelled good."""

    trees: FlatTrees

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        boosting_config: BoostingConfig | None = None,
        seed: int = SEED,
    ) -> "QualityClassifier":
        """Train on ``docs_df`` (``doc_id``, ``text``) and ``labels_df`` (``doc_id``, ``label``: 1 good, 0 bad).

        Executors compute features for at most ``max_training_rows`` labelled documents, and only the features are
        collected to the driver. Documents with no ID, label or words are ignored, and duplicate rows count once.
        If either class is missing, every text with at least one word scores 0.5. Training is independent of
        partitioning. Scores are corrected to the class prior of the full label set, regardless of the sample's ratio.
        """
        examples = (
            sample_training_examples(docs_df, labels_df, max_training_rows, seed)
            .select(
                "doc_id",
                "label",
                "weight",
                compute_statistics("text").alias("statistics"),
            )
            .groupBy("doc_id", "label", "weight")
            .agg(F.max("statistics").alias("statistics"))
            .select("doc_id", "label", "weight", "statistics.*")
            .filter("words > 0")
            .toArrow()
            .sort_by("doc_id")
        )
        features = np.column_stack(
            [examples[name].to_numpy() for name in STATISTIC_NAMES]
        )
        fitted_labels = examples["label"].to_numpy()
        trees = fit_trees(
            features, fitted_labels, boosting_config or BoostingConfig(), seed
        )
        return cls(
            replace(
                trees,
                base=trees.base + compute_prior_correction(examples, fitted_labels),
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return a double score in [0, 1] for text of any length, or 0 if it is null or has no words."""
        trees = self.trees

        def score_batch(texts: Texts) -> pa.Array:
            features = _extract_features(texts)
            return pa.array(
                trees.probabilities(features)
                * (features[:, STATISTIC_NAMES.index("words")] > 0)
            )

        return make_text_udf(score_batch, "double")(text)

    def keep(
        self, docs_df: DataFrame, min_score: float = MIN_QUALITY_SCORE
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, with no shuffle or deduplication."""
        return docs_df.filter(self.score("text") >= min_score)


def _extract_features(texts: Texts) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values())).astype(
        np.float64
    )
