"""Tests for the gradient-boosted trees and the quality classifier, evaluated on held-out rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import to_pandas
from tests.llm.corpora import (
    generate_low_quality_text,
    generate_prose,
    create_partitioned_df,
    make_texts,
)
from tillroll.llm.boosting import BoostingConfig, fit_trees
from tillroll.llm.examples import sample_training_examples
from tillroll.llm.quality import QualityClassifier
from tillroll.llm.text_statistics import compute_document_statistics

TEXTS = "doc_id long, text string"
LABELS = "doc_id long, label int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    docs = [
        (
            doc_id,
            (
                generate_prose(rng, rng.randint(2, 12))
                if doc_id % 4
                else generate_low_quality_text(rng)
            ),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (900, 0),
        (500, 1),
    ]
    return create_partitioned_df(
        spark, [*docs, *docs[:9], (500, None), (None, "text")], TEXTS
    ), create_partitioned_df(spark, labels, LABELS)


@pytest.fixture(scope="module")
def classifier(examples):
    return QualityClassifier.fit(*examples)


def test_document_statistics_match_hand_computed_values():
    actual = compute_document_statistics(
        make_texts(["Go go 42!\nGo go 42!\nOk.", None, "ok"])
    )
    expected = {
        "words": 7,
        "lines": 3,
        "upper_case_share": 3 / 23,
        "digit_share": 4 / 23,
        "mean_word_length": 17 / 7,
        "odd_word_end_share": 3 / 7,
        "stutter_share": 2 / 7,
        "finished_line_share": 1 / 3,
        "repeated_word_share": 4 / 7,
        "top_word_share": 3 / 7,
        "repeated_trigram_share": 1 / 5,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name][0] for name in expected} == pytest.approx(expected)
    assert all(values[1] == 0 for values in actual.values())


def test_trees_learn_interaction_and_vectorised_traversal_matches_recursive():
    rows = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((rows[:, 0] > 0.3) != (rows[:, 1] > -0.5)).astype(int)
    trees = fit_trees(
        rows[:3000], labels[:3000], BoostingConfig(trees=40, feature_share=1.0), seed=1
    )
    assert ((trees.probabilities(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.98

    def traverse(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 15:
            return trees.leaves[tree, node - 15]
        return traverse(
            row,
            tree,
            2 * node
            + (
                2
                if row[trees.features[tree, node]] > trees.thresholds[tree, node]
                else 1
            ),
        )

    margins = np.array(
        [
            trees.base + sum(traverse(row, tree) for tree in range(40))
            for row in rows[:50]
        ]
    )
    np.testing.assert_allclose(
        trees.probabilities(rows[:50]), 1 / (1 + np.exp(-margins))
    )


def test_drops_low_quality_text_and_keeps_prose_on_held_out_data(spark, classifier):
    rng = random.Random(1)
    docs = create_partitioned_df(
        spark,
        [
            (
                doc_id,
                generate_prose(rng) if doc_id % 2 else generate_low_quality_text(rng),
            )
            for doc_id in range(200)
        ],
        TEXTS,
    )
    assert sorted(row.doc_id for row in classifier.keep(docs).collect()) == list(
        range(1, 200, 2)
    )


def test_handles_edge_case_rows(spark, classifier):
    rng = random.Random(2)
    prose = generate_prose(rng)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose),
        (4, prose),
        (None, prose),
        (5, prose + " $$$ |" * 400_000),
    ]
    docs = create_partitioned_df(spark, rows, TEXTS).withColumns(
        {"score": F.lit("clash"), "statistics": F.lit(0)}
    )
    scores = to_pandas(
        docs.select("doc_id", classifier.score("text").alias("score")), "doc_id"
    ).score
    assert (
        list(scores[:3]) == [0, 0, 0]
        and scores[3] == scores[4] == scores[6] > 0.9
        and scores[5] < 0.1
    )
    filtered_df = classifier.keep(docs)
    assert (
        filtered_df.columns == docs.columns
        and [row.score for row in filtered_df.collect()] == ["clash"] * 3
    )
    assert classifier.keep(docs.limit(0)).isEmpty()


def test_scores_invalid_utf8_text(spark, classifier):
    # The bytes are intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        F.lit(b"ta \xff\xc3 ri").cast("string").alias("text")
    )
    assert 0 <= malformed_df.select(classifier.score("text")).first()[0] <= 1


def test_sample_is_capped_and_fit_is_independent_of_partitioning(examples, classifier):
    docs, labels = examples
    sample_df = (
        sample_training_examples(docs, labels, max_rows=20, seed=0)
        .select("doc_id", "label")
        .distinct()
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 10, 1: 10}
    refitted = QualityClassifier.fit(
        docs.repartition(7).withColumn("label", F.lit("clash")), labels
    )
    np.testing.assert_array_equal(refitted.trees.leaves, classifier.trees.leaves)


@pytest.mark.parametrize("max_rows", [1000, 200, 40])
def test_scores_match_class_prior_for_any_sample_cap(spark, max_rows):
    docs = create_partitioned_df(
        spark,
        [(doc_id, generate_prose(random.Random(0))) for doc_id in range(500)],
        TEXTS,
    )
    labels = create_partitioned_df(
        spark, [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(500)], LABELS
    )
    model = QualityClassifier.fit(docs, labels, max_training_rows=max_rows)
    assert docs.select(model.score("text")).first()[0] == pytest.approx(0.9)


def test_accepts_all_non_blank_text_without_negative_examples(examples):
    docs, labels = examples
    untrained = QualityClassifier.fit(docs, labels.where("label = 1"))
    assert {row[0] for row in docs.select(untrained.score("text")).collect()} == {
        0.0,
        0.5,
    }
