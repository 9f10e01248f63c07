"""Toxicity classification using a convolutional network over the full text, with per-language thresholds."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.convolution import TextCNN, TrainingConfig, fit_network, encode_words
from tillroll.llm.examples import (
    get_valid_labels,
    compute_prior_correction,
    sample_training_examples,
)
from tillroll.llm.identity import deduplicate_by_id
from tillroll.llm.texts import Texts, make_text_udf
from tillroll.operators.joins import join_lookup
from tillroll.settings import SEED, validate_count
from tillroll.workspace import stage

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_WORDS = 4_000_000
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
MIN_CALIBRATION_ROWS = 20


@dataclass(frozen=True)
class ToxicityClassifier:
    """Predicts the probability that a text is labelled toxic, based only on the text."""

    network: TextCNN

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_training_words: int = MAX_TRAINING_WORDS,
        training: TrainingConfig | None = None,
        seed: int = SEED,
    ) -> "ToxicityClassifier":
        """Train on ``docs_df`` (``doc_id``, ``text``) and ``labels_df`` (``doc_id``, ``label``: 1 toxic, 0 clean).

        Whole documents are sampled per class, up to half of ``max_training_rows`` or ``max_training_words``, and
        collected to the driver at eight bytes per word. Documents exceeding a tenth of their class's word budget are
        sampled last so they do not dominate. Documents with no ID, label or words are ignored, and duplicate rows
        count once. If either class is missing, every text scores 0. Scores are corrected to the class prior of the
        full label set, regardless of the sample's ratio.
        """
        validate_count("max_training_words", max_training_words, 2)
        examples_df = sample_training_examples(
            docs_df, labels_df, max_training_rows, seed
        )
        encoded_df = examples_df.withColumn(
            "codes", make_text_udf(_to_word_code_array, "array<long>")("text")
        ).drop("text")
        encoded_df = deduplicate_by_id(
            stage(encoded_df.withColumn("words", F.size("codes"))), "doc_id", "codes"
        )

        max_words_per_class = max_training_words // 2
        is_oversized = F.col("words") > max_words_per_class // 10
        cumulative_words = F.sum("words").over(
            Window.partitionBy("label").orderBy(is_oversized, "draw", "doc_id")
        )
        cumulative_df = encoded_df.filter(
            F.col("words").between(1, max_words_per_class)
        ).select("doc_id", cumulative_words.alias("so_far"))
        sample = _collect_training_data(
            encoded_df.join(
                F.broadcast(
                    cumulative_df.filter(F.col("so_far") <= max_words_per_class)
                ),
                "doc_id",
            )
        )
        nonempty_examples = (
            encoded_df.filter("words > 0").select("label", "weight").toArrow()
        )
        network = fit_network(*sample, training or TrainingConfig(), seed)
        return cls(
            replace(
                network,
                intercept=network.intercept
                + compute_prior_correction(nonempty_examples, fitted_labels=sample[-1]),
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return a double score in [0, 1] for text of any length, or 0 if it is null or has no words."""
        network = self.network
        return make_text_udf(
            lambda texts: pa.array(network.probabilities(*encode_words(texts))),
            "double",
        )(text)

    def judge(self, docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Classify each row, returning ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and ``toxic``.

        Scores at or above the threshold are toxic. Null or uncalibrated languages use ``DEFAULT_THRESHOLD``.
        Duplicate rows are preserved, other columns are ignored, and empty input produces an empty result.
        """
        scored_df = stage(
            docs_df.select(
                "doc_id",
                F.col("lang").cast("string"),
                self.score("text").alias("score"),
            )
        )
        threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
        return join_lookup(
            scored_df,
            calibrate_language_thresholds(scored_df, labels_df),
            "lang",
            "left",
        ).select(
            "doc_id",
            "lang",
            "score",
            threshold.alias("threshold"),
            (F.col("score") >= threshold).alias("toxic"),
        )

    def keep(self, docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Drop rows whose ``doc_id`` is null or appears on any row classified as toxic, preserving all columns."""
        docs_df = docs_df.filter(F.col("doc_id").isNotNull())
        toxic_ids_df = (
            self.judge(docs_df, labels_df).filter("toxic").select("doc_id").distinct()
        )
        return join_lookup(docs_df, toxic_ids_df, "doc_id", "left_anti").select(
            docs_df["*"]
        )


def calibrate_language_thresholds(
    scored_df: DataFrame,
    labels_df: DataFrame,
    min_rows_per_class: int = MIN_CALIBRATION_ROWS,
) -> DataFrame:
    """Find the ``threshold`` on ``score`` that maximises F1 over all labelled documents for each ``lang``.

    Scores are aggregated into per-language histograms, so large languages do not cause skew. Ties go to the threshold
    closest to ``DEFAULT_THRESHOLD``. Each language needs at least ``min_rows_per_class`` documents of each class.
    """
    score_bin = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    )
    histogram_df = (
        scored_df.filter(F.col("lang").isNotNull())
        .groupBy("doc_id", "lang")
        .agg(F.max(score_bin).alias("step"))
        .join(get_valid_labels(labels_df), "doc_id")
        .groupBy("lang", "step")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    predicted_toxic = (F.col("step") >= F.col("cut")).cast("int")
    confusion_counts_df = (
        histogram_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.sum(predicted_toxic * F.col("toxic")).alias("caught"),
            F.sum(predicted_toxic * F.col("clean")).alias("wronged"),
        )
    )
    f1 = 2 * F.col("caught") / (F.col("toxic") + F.col("caught") + F.col("wronged"))
    ranking_key = F.struct(
        f1, -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible_df = confusion_counts_df.filter(
        F.least("toxic", "clean") >= max(min_rows_per_class, 1)
    )
    return eligible_df.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold")
    )


def _to_word_code_array(texts: Texts) -> pa.Array:
    codes, word_counts = encode_words(texts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(word_counts).astype(np.int32), codes
    )


def _collect_training_data(
    sample_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect word codes, word counts and labels in ID order. The codes dominate memory and are copied only once."""
    table = sample_df.toArrow()
    sort_indices = np.argsort(table["doc_id"].to_numpy())
    codes = np.concatenate(
        [
            np.empty(0, np.int64),
            *(table["codes"][row_idx].values.to_numpy() for row_idx in sort_indices),
        ]
    )
    return codes, *(
        table[name].to_numpy().astype(np.int64)[sort_indices]
        for name in ("words", "label")
    )
