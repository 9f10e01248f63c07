"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, assert_same_rows, configured
from tests.llm.corpora import (
    compute_expected_components,
    create_partitioned_df,
    generate_words,
)
from tillroll.llm import incidence, jaccard
from tillroll.llm.jaccard import drop_near_duplicates, cluster_by_jaccard

TEXTS_SCHEMA = "doc_id long, text string"


def brute_force_jaccard_groups(
    rows: list[tuple], n: int, threshold: str
) -> list[tuple]:
    ngrams = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        ngrams[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if ngrams[a]
        and len(ngrams[a] & ngrams[b])
        >= Fraction(threshold) * len(ngrams[a] | ngrams[b])
    ]
    return [
        (doc_id, len(ngrams[doc_id]), *group)
        for doc_id, group in compute_expected_components(ngrams, edges).items()
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus in which about a third of the documents are near duplicates of one text.

    It also contains edit chains, exact duplicates, texts that differ only in unique words, and shared boilerplate.
    """
    rng = random.Random(3)

    def mutate(words: list[str], n_edits: int) -> list[str]:
        mutated = list(words)
        for _ in range(n_edits):
            mutated[rng.randrange(len(mutated))] = generate_words(rng, 1)[0]
        return mutated[: len(mutated) - rng.choice([0, 0, 5])]

    base_text = generate_words(rng, 120)
    boilerplate = generate_words(rng, 60)
    chain = [generate_words(rng, 200)]
    for _ in range(15):
        chain.append(mutate(chain[-1], 2))
    texts = [*chain, *(mutate(base_text, rng.randint(0, 3)) for _ in range(110))]
    texts += [
        generate_words(rng, rng.randint(0, 14))
        + boilerplate
        + generate_words(rng, rng.choice([0, 3, 80]))
        for _ in range(80)
    ]
    texts += [
        boilerplate + [f"own{variant}-{i}" for i in range(length)]
        for variant, length in enumerate([0, *[2, 10, 14] * 4])
    ]
    rare_prefix = generate_words(rng, 60)
    texts += [
        rare_prefix + [f"own{variant}-{i}" for i in range(10)]
        for variant in (50, 50, 51, 52)
    ]
    for _ in range(25):
        original = generate_words(rng, rng.randint(1, 150))
        texts += [
            original,
            original,
            mutate(original, 1),
            [word.upper() for word in original],
        ]
    return list(
        zip(
            rng.sample(range(-500, 10**6), len(texts)),
            map(" ".join, texts),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("n", "threshold", "block_rows", "hot_from"),
    [(5, "0.8", 1024, 256), (3, "0.85", 16, 10)],
)
def test_blocking_pruning_and_hot_ngram_handling_preserve_all_edges(
    spark, n, threshold, block_rows, hot_from
):
    rows = make_near_duplicate_corpus()
    hot_ngram_patch = mock.patch.multiple(
        incidence, HOT_DOCUMENTS=hot_from, MAX_HOT_NGRAMS=150
    )
    with hot_ngram_patch, configured(
        spark, LARGE_DATA_CONF if block_rows < 1024 else {}
    ):
        result = cluster_by_jaccard(
            create_partitioned_df(spark, rows, TEXTS_SCHEMA),
            n,
            float(threshold),
            block_rows,
        )
        assert_same_rows(result, brute_force_jaccard_groups(rows, n, threshold))


def test_two_stage_shuffle_produces_same_edges(spark, plans_until):
    rows = make_near_duplicate_corpus()
    with mock.patch.multiple(
        incidence, MAX_FAN_OUT=15, HOT_DOCUMENTS=10, MAX_HOT_NGRAMS=150
    ):
        result = cluster_by_jaccard(create_partitioned_df(spark, rows, TEXTS_SCHEMA))
    assert "repack" in plans_until(result)
    assert_same_rows(result, brute_force_jaccard_groups(rows, 5, "0.8"))


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(300_000)))
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t"),
            (None, "a b"),
            (4, "a B"),
            (4, "a B"),
            (5, "A\x0bb"),
            (5, "z"),
        ],
        *[
            (6, "a\xa0b"),
            (7, "É"),
            (8, "é"),
            (9, "a b c d e f g h"),
            (10, "a b c d e f g h i"),
        ],
        *[
            (11, "a b c d e f g"),
            (12, long_text),
            (13, long_text + " end"),
            (14, "x " * 50),
            (15, "x " * 5),
        ],
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "size", "digest", "component_id", "n_links"], F.lit("clash")
    )
    expected = [
        *[
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 0, 3, 0),
            (4, 1, 4, 1),
            (5, 1, 4, 1),
            (6, 1, 6, 0),
            (7, 1, 7, 0),
        ],
        *[
            (8, 1, 8, 0),
            (9, 4, 9, 1),
            (10, 5, 9, 1),
            (11, 3, 11, 0),
            (12, 299_996, 12, 1),
            (13, 299_997, 12, 1),
        ],
        *[(14, 1, 14, 1), (15, 1, 14, 1)],
    ]
    assert_same_rows(
        cluster_by_jaccard(
            create_partitioned_df(spark, rows, TEXTS_SCHEMA).withColumns(
                conflicting_columns
            )
        ),
        expected,
    )


def test_boilerplate_and_exact_duplicates_produce_no_tiles(spark):
    rng = random.Random(0)
    boilerplate = generate_words(rng, 60)
    duplicate_body = generate_words(rng, 100)
    rows = [
        (
            i,
            " ".join(
                boilerplate
                + (duplicate_body if i % 3 == 0 else generate_words(rng, 100))
            ),
        )
        for i in range(3000)
    ]
    with mock.patch.object(jaccard, "_tiles", wraps=jaccard._tiles) as tiles_spy:
        deduplicated = drop_near_duplicates(
            create_partitioned_df(spark, rows, TEXTS_SCHEMA)
        )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        i for i in range(3000) if i % 3 or i == 0
    ]
    assert jaccard._tiles(*tiles_spy.call_args.args).isEmpty()


def test_templated_documents_collapse_to_few_rows_before_tiling(spark):
    template = generate_words(random.Random(1), 80)
    words = F.array_insert(
        F.lit(template), F.expr("int(doc_id % 3 + 1)"), F.col("doc_id").cast("string")
    )
    docs = (
        spark.range(20_000, numPartitions=4)
        .toDF("doc_id")
        .withColumn("text", F.array_join(words, " "))
    )
    with mock.patch.object(jaccard, "_tiles", wraps=jaccard._tiles) as tiles_spy:
        assert_same_rows(
            cluster_by_jaccard(docs).groupBy("component_id", "n_links").count(),
            [(0, 19_999, 20_000)],
        )
    assert tiles_spy.call_args.args[0].count() == 3


def test_handles_empty_input(spark):
    assert (
        cluster_by_jaccard(create_partitioned_df(spark, [], TEXTS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("setting", [{"threshold": 0}, {"threshold": 1.5}, {"n": 0}])
def test_rejects_invalid_parameters(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        cluster_by_jaccard(None, **setting)
