"""Test binary codes and near-duplicate clustering against exact pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, assert_same_rows, configured, to_pandas
from tests.llm.corpora import compute_expected_components, create_partitioned_df
from tillroll.llm.binary_codes import (
    encode,
    estimate_cosines,
    may_reach_threshold,
    random_rotation,
)
from tillroll.llm.cells import Cells
from tillroll.llm.embedding_dedup import (
    ROWS_PER_CELL,
    MARGIN_STD_DEVS,
    cluster_by_cosine,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_cosine_estimates_are_unbiased_over_rotations_for_sparse_vectors(cosine):
    pair = np.zeros((2, 64))
    pair[:, :2] = [[1, 0], [cosine, np.sqrt(1 - cosine**2)]]
    code_pairs = [
        encode(pair @ random_rotation(64, seed), np.array([seed, -seed]))
        for seed in range(1500)
    ]
    assert np.mean(
        [estimate_cosines(codes[:1], codes[1:]) for codes in code_pairs]
    ) == pytest.approx(cosine, abs=0.007)


def test_bound_keeps_pairs_at_threshold_and_prunes_unrelated_pairs():
    rng = np.random.default_rng(0)
    vectors = l2_normalise(rng.normal(size=(2000, 64)))
    ids = np.arange(2000)
    candidates = may_reach_threshold(
        encode(vectors, ids),
        encode(generate_vectors_at_cosine(rng, vectors, 0.9), ids),
        0.9,
        MARGIN_STD_DEVS,
    )
    assert (
        candidates.diagonal().mean() >= 0.999
        and (candidates.sum() - candidates.trace()) / candidates.size < 1e-4
    )


@pytest.mark.parametrize("vectors", [10**4, 10**6, 10**8])
def test_pairs_at_threshold_share_a_cell_regardless_of_cell_count(vectors):
    rng = np.random.default_rng(0)
    cells = Cells.fit(
        lambda n_samples: l2_normalise(rng.normal(size=(min(n_samples, 10_000), 64))),
        vectors,
        ROWS_PER_CELL,
    )
    queries = l2_normalise(rng.normal(size=(1000, 64)))
    query_cells = cells.nearest(queries)
    neighbour_cells = cells.nearest(generate_vectors_at_cosine(rng, queries, 0.9))
    assert (query_cells[:, :, None] == neighbour_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.93


def test_tiled_dense_cluster_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.normal(size=(300, 48)))
    chain = [l2_normalise(rng.normal(size=48))]
    for _ in range(12):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.93))
    cluster = generate_vectors_at_cosine(rng, np.tile(base_vectors[0], (220, 1)), 0.95)
    vectors = np.vstack(
        [
            base_vectors,
            chain,
            cluster,
            cluster[:20],
            3 * base_vectors[:30],
            generate_vectors_at_cosine(rng, base_vectors[30:90], 0.899),
        ]
    )
    ids = rng.permutation(len(vectors))
    edges = ids[
        np.argwhere(np.triu(l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9, 1))
    ].tolist()
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in compute_expected_components(
            ids.tolist(), edges
        ).items()
    ]
    with configured(spark, LARGE_DATA_CONF):
        vectors_df = create_partitioned_df(
            spark, zip(ids.tolist(), vectors.tolist(), strict=True), VECTORS_SCHEMA
        )
        assert_same_rows(cluster_by_cosine(vectors_df, cell_rows=40), expected)


@pytest.mark.parametrize("closeness", [0.99, 0.95])
def test_counts_all_edges_of_cluster_spanning_many_cells(spark, closeness):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalise(rng.normal(size=(2000, 64)))
    cluster = generate_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (1000, 1)), closeness
    )
    vectors = np.vstack([base_vectors, cluster, cluster[:50]])
    expected_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    result = to_pandas(
        cluster_by_cosine(
            create_partitioned_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
            cell_rows=32,
        ),
        "vec_id",
    )
    np.testing.assert_array_equal(result.n_links, expected_degrees)
    np.testing.assert_array_equal(
        result.component_id, np.where(expected_degrees > 0, 0, result.vec_id)
    )


def test_high_recall_just_above_threshold_and_no_edges_just_below(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalise(rng.normal(size=(4000, 100)) + 0.5)
    vectors = np.vstack(
        [
            originals,
            generate_vectors_at_cosine(rng, originals[:2000], 0.9001),
            generate_vectors_at_cosine(rng, originals[2000:], 0.8999),
        ]
    )
    result = to_pandas(
        cluster_by_cosine(
            create_partitioned_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
        ),
        "vec_id",
    )
    is_similar = result.vec_id % 4000 < 2000
    assert (
        result.n_links[is_similar].mean() >= 0.98
        and result.n_links.max() == 1
        and result.n_links[~is_similar].sum() == 0
    )


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1e300, 0.0]),
        (11, [1e-300]),
        (11, [1e-300]),
        (12, [0.0, 1.0]),
        (None, [1.0]),
    ]
    vectors_df = create_partitioned_df(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["id", "vector", "kept"], F.lit("clash"))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid)), 12]]
    assert_same_rows(
        cluster_by_cosine(vectors_df),
        [*singletons, (10, 1, 10, True), (11, 1, 10, False)],
    )


def test_threshold_is_inclusive(spark):
    vectors_df = create_partitioned_df(
        spark, [(1, [1.0, 0.0]), (2, [4.0, 3.0])], VECTORS_SCHEMA
    )
    assert_same_rows(
        cluster_by_cosine(vectors_df, threshold=0.8),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_handles_empty_input(spark):
    assert (
        cluster_by_cosine(create_partitioned_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )
