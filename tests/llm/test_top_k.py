"""Tests comparing histogram-based top-k selection with a brute-force sort of all scores."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, assert_same_rows, configured
from tests.llm.corpora import create_partitioned_df
from tillroll.llm.top_k import top_k_search
from tillroll.llm.vectors import quantise

VECTORS_SCHEMA = "vec_id long, embedding array<long>"
INT64_MAX = 2**63 - 1


def brute_force_top_k(
    candidates: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        dot_products = (
            (sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )
        top_matches = sorted(
            (-max(-INT64_MAX, min(score, INT64_MAX)), vec_id)
            for score, vec_id in dot_products
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return rows


def test_query_blocks_match_brute_force_with_many_ties(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-1000, 1000), 600)
    rows = [
        (
            vec_id,
            (
                [40, -40, 40]
                if vec_id % 3 == 0
                else [rng.randint(-40, 40) for _ in range(3)]
            ),
        )
        for vec_id in ids
    ]
    queries = [*rows[:24], (5000, [0, 0, 0])]
    with configured(spark, LARGE_DATA_CONF):
        result_df = top_k_search(
            create_partitioned_df(spark, rows, VECTORS_SCHEMA, 5),
            create_partitioned_df(spark, queries, VECTORS_SCHEMA),
            10,
            block_queries=13,
        )
        assert_same_rows(result_df, brute_force_top_k(rows, queries, 10))


def test_scores_are_exact_beyond_double_precision_and_saturate_on_int64_overflow(spark):
    rows = list(
        enumerate(
            [[2**30, 1], [2**30, 2], [2**30, 3], [2**62, 2**62], [-(2**62), 0], [1, -1]]
        )
    )
    vectors = create_partitioned_df(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        top_k_search(vectors, vectors, 4), brute_force_top_k(rows, rows, 4)
    )


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [(0, [1.0, -0.3]), (1, [0.5]), (2, []), (3, [-0.01, 0.26, 9.0])]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [-float("inf")]),
        (None, [1.0]),
        (1, [0.75]),
    ]
    embeddings = create_partitioned_df(
        spark,
        [*valid_rows, *valid_rows, *invalid_rows],
        "vec_id long, embedding array<float>",
    )
    vectors = embeddings.withColumns(
        {"embedding": quantise("embedding", 4), "score": F.lit("clash")}
    )
    quantised_rows = [(0, [4, -2]), (1, [2]), (2, []), (3, [-1, 1, 36])]
    assert_same_rows(
        top_k_search(vectors, vectors, 10),
        brute_force_top_k(quantised_rows, quantised_rows, 10),
    )


@pytest.mark.parametrize(
    ("candidates", "queries"),
    [([], [(0, [1])]), ([(0, [1])], []), ([(0, [1])], [(0, [1])])],
)
def test_returns_empty_result_when_there_are_no_matches(spark, candidates, queries):
    result_df = top_k_search(
        create_partitioned_df(spark, candidates, VECTORS_SCHEMA),
        create_partitioned_df(spark, queries, VECTORS_SCHEMA),
        3,
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )
