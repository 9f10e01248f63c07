"""Tests for the text CNN and the toxicity classifier, using synthetic texts with invented insults."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_pandas
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_prose,
    create_partitioned_df,
    make_texts,
    generate_words,
)
from tillroll.llm import convolution
from tillroll.llm.convolution import (
    TextCNN,
    TrainingConfig,
    sample_batch,
    fit_network,
    compute_gradients,
    encode_words,
)
from tillroll.llm.toxicity import ToxicityClassifier, calibrate_language_thresholds

LABELS_SCHEMA = "doc_id long, label int"
FAST_TRAINING_CONFIG = TrainingConfig(steps=200)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    docs = [
        (doc_id, generate_prose(rng, insults=2 * (doc_id % 5 == 0)), "en", "web")
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (500, 1),
    ]
    return create_partitioned_df(
        spark, [*docs, *docs[:9], (500, None, None, None)], DOCUMENTS_SCHEMA
    ), create_partitioned_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(examples):
    return ToxicityClassifier.fit(*examples, training=FAST_TRAINING_CONFIG)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    word_counts = np.array([5, 1, 7])
    labels = np.array([1, 0, 1])
    network = TextCNN(
        None,
        None,
        rng.normal(size=(3, 4, 2)),
        rng.normal(size=4),
        rng.normal(size=4),
        np.zeros(1),
    )
    embeddings = rng.normal(size=(13, 2))

    def compute_loss() -> float:
        logits = (
            network.pool(*network.convolve(embeddings, word_counts)[1:])
            @ network.output
            + network.intercept
        )
        return np.logaddexp(0, logits * (1 - 2 * labels)).sum()

    dense_grads, word_indices, word_grads = compute_gradients(
        network, embeddings, word_counts, labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, word_indices, word_grads)
    params = [
        network.kernels,
        network.biases,
        network.output,
        network.intercept,
        embeddings,
    ]
    for param, grad in zip(params, [*dense_grads, embedding_grads], strict=True):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-3
            assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
                grad[index], abs=0.01
            )
            param[index] -= 1e-3


def test_wider_filters_learn_phrase_that_unigram_filters_miss():
    rng, labels = random.Random(0), np.arange(800) % 2
    phrases = [
        ("go away", "") if label else rng.choice([("away go", ""), ("go", "away")])
        for label in labels
    ]
    texts = [
        " ".join([*generate_words(rng, 4), first, *generate_words(rng, 4), second])
        for first, second in phrases
    ]
    train_data = encode_words(make_texts(texts[:600]))
    test_data = encode_words(make_texts(texts[600:]))

    def evaluate_accuracy(config: TrainingConfig) -> float:
        scores = fit_network(*train_data, labels[:600], config, seed=0).probabilities(
            *test_data
        )
        return ((scores >= 0.5) == labels[600:]).mean()

    assert (
        evaluate_accuracy(TrainingConfig()) > 0.95
        and evaluate_accuracy(replace(TrainingConfig(), widths=(1,))) < 0.65
    )


def test_drops_toxic_text_and_keeps_clean_text_on_held_out_data(
    spark, examples, classifier
):
    rng = random.Random(1)
    docs = create_partitioned_df(
        spark,
        [
            (doc_id, generate_prose(rng, insults=doc_id % 2), "en", None)
            for doc_id in range(1000, 1200)
        ],
        DOCUMENTS_SCHEMA,
    )
    assert sorted(
        row.doc_id for row in classifier.keep(docs, examples[1]).collect()
    ) == list(range(1000, 1200, 2))


def test_handles_edge_case_rows(spark, examples, classifier):
    clean_text = generate_prose(random.Random(2))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, clean_text * 5000),
        (5, clean_text * 5000 + " «GRUBNIK»"),
        (6, "MÜFFELKOPF"),
    ]
    docs = create_partitioned_df(
        spark,
        [(*row, None, None) for row in [*rows, rows[-1], (None, clean_text)]],
        DOCUMENTS_SCHEMA,
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "toxic", "threshold", "label"], F.lit("clash"))
    )
    predictions = to_pandas(classifier.judge(docs, examples[1]), "doc_id")
    assert list(predictions.score[:3]) == [0, 0, 0] and set(predictions.threshold) == {
        0.5
    }
    assert list(predictions.toxic) == [
        False,
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    assert_same_rows(classifier.keep(docs, examples[1]), docs.where("doc_id < 5"))
    assert classifier.judge(docs.limit(0), examples[1]).isEmpty()


def test_chunked_scoring_matches_unchunked_scoring(classifier, monkeypatch):
    rng = random.Random(3)
    encoded = encode_words(
        make_texts(
            [
                " ".join(generate_words(rng, length) + ["grubnik"] * (length % 2))
                for length in range(40)
            ]
        )
    )
    unchunked_scores = classifier.network.probabilities(*encoded)
    monkeypatch.setattr(convolution, "_WORDS_AT_ONCE", 4)
    np.testing.assert_allclose(
        classifier.network.probabilities(*encoded), unchunked_scores, rtol=1e-4
    )


def test_very_long_texts_are_sampled_rarely_and_at_most_one_per_batch():
    rng = np.random.default_rng(0)
    word_counts = np.array([100] * 18 + [500_000] * 2)
    long_texts_per_batch = [
        (sample_batch(word_counts, 32, rng) >= 18).sum() for _ in range(1000)
    ]
    assert max(long_texts_per_batch) == 1 and 100 < sum(long_texts_per_batch) < 300


def test_long_documents_do_not_displace_other_training_examples(
    spark, examples, classifier
):
    (docs, labels), long_doc_ids = examples, range(600, 700)
    docs = docs.union(
        create_partitioned_df(
            spark,
            [(doc_id, "ta " * 49_000, "en", "web") for doc_id in long_doc_ids],
            DOCUMENTS_SCHEMA,
        )
    )
    labels = labels.union(
        create_partitioned_df(
            spark, [(doc_id, doc_id % 2) for doc_id in long_doc_ids], LABELS_SCHEMA
        )
    )
    refitted = ToxicityClassifier.fit(
        docs, labels, max_training_words=100_000, training=FAST_TRAINING_CONFIG
    )
    np.testing.assert_array_equal(refitted.network.usage, classifier.network.usage)


@pytest.mark.parametrize(
    ("max_rows", "max_words"), [(80, 10**6), (1000, 400), (200, 600)]
)
def test_scores_match_class_prior_for_any_sample_cap(spark, max_rows, max_words):
    # No two texts share a word, so the model can only learn the class prior.
    rows = [
        (doc_id, " ".join(f"{doc_id}{letter}" for letter in "abcde"), "en", "web")
        for doc_id in range(500)
    ]
    docs = create_partitioned_df(spark, rows, DOCUMENTS_SCHEMA)
    labels = create_partitioned_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(500)], LABELS_SCHEMA
    )
    model = ToxicityClassifier.fit(
        docs, labels, max_rows, max_words, FAST_TRAINING_CONFIG
    )
    assert docs.select(model.score(F.lit("ta ri mo ne lu"))).first()[
        0
    ] == pytest.approx(0.1, abs=0.03)


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scores_by_lang = {
        "shy": (0.05, 0.305),
        "loud": (0.705, 1.0),
        "plain": (0.1, 0.9),
        None: (0.05, 0.3),
    }
    rows = [
        (lang, class_scores[label], label)
        for lang, class_scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(20)
    ]
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1), ("shy", 0.9, 0)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_scores_df = create_partitioned_df(
        spark, rows_with_ids, "doc_id long, lang string, score double, label int"
    )
    thresholds_df = calibrate_language_thresholds(
        labelled_scores_df.drop("label"), labelled_scores_df
    )
    assert_same_rows(thresholds_df, [("shy", 0.3), ("loud", 0.71), ("plain", 0.5)])


@pytest.mark.parametrize(
    ("wanted", "words_allowed"), [("label = 0", 10**6), ("true", 2)]
)
def test_scores_are_zero_when_training_sample_lacks_a_class(
    examples, wanted, words_allowed
):
    docs, labels = examples
    untrained = ToxicityClassifier.fit(
        docs, labels.where(wanted), max_training_words=words_allowed
    )
    assert docs.agg(F.max(untrained.score("text"))).first()[0] == 0
