"""Tests for feature scaling, PCA and k-means against NumPy reference implementations."""

from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import configured, run_sql, to_pandas
from tests.shops import make_line, make_separable_rfm_rows, create_rfm_df, write_tables
from tillroll.operators import kmeans
from tillroll.operators.projection import compute_principal_components
from tillroll.operators.scaling import standardise
from tillroll.operators.segments import (
    MAX_CENTRES_SETTING,
    SegmentModel,
    refit,
    build_segment_table,
    with_segment_names,
)
from tillroll.plans import inputs_sql, segments
from tillroll.schema import RFM_FEATURES
from tillroll.sources.tables import OutputFolder

FEATURES_AND_LABELS_SQL = f"""
WITH {inputs_sql.LABELLED}
SELECT scaled.*, segment_no FROM scaled LEFT JOIN labelled USING (customer_id) ORDER BY customer_id"""


def load_features_and_labels(input_dir: str) -> tuple[np.ndarray, np.ndarray]:
    features_pdf = run_sql(FEATURES_AND_LABELS_SQL, input_dir).to_pandas()
    return (
        features_pdf[list(RFM_FEATURES)].to_numpy(),
        features_pdf.segment_no.to_numpy(),
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centres).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centres: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        assignments = squared_distances(points, centres).argmin(axis=1)
        means = np.array(
            [
                points[assignments == i].mean(axis=0) if i in assignments else centre
                for i, centre in enumerate(centres)
            ]
        )
        centres, shift = means, np.square(means - centres).sum()
        if shift <= tolerance:
            return centres, iteration
    return centres, 300


def compute_best_inertia(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    return min(
        squared_distances(
            points, run_lloyd_kmeans(points, rng.permutation(points)[:k], 0)[0]
        )
        .min(axis=1)
        .sum()
        for _ in range(10)
    )


def test_pca_takes_sign_from_first_tied_loading_and_zeroes_components_without_variance():
    pc1, pc2, _ = compute_principal_components(np.outer([1.0, -1, -1], [1.0, -1, -1]))
    np.testing.assert_allclose(pc1, np.array([1, -1, -1]) / 3**0.5)
    assert not pc2.any()


def test_constant_feature_scales_to_exactly_zero(spark):
    scaled_rows = standardise(
        create_rfm_df(spark, [(days, 3, 0.1, None) for days in range(50)]).repartition(
            7
        )
    ).collect()
    assert {(row.frequency_z, row.monetary_z) for row in scaled_rows} == {(0.0, 0.0)}


def test_clustering_recovers_segments_in_spend_order_regardless_of_partitioning(spark):
    rfm_df = create_rfm_df(spark, make_separable_rfm_rows(40))
    model, repartitioned_model = (
        SegmentModel.by_clustering(df) for df in (rfm_df, rfm_df.repartition(5))
    )
    assert all(
        row.cluster_no == row.segment_no
        for row in model.assign(rfm_df, "cluster_no").collect()
    )
    np.testing.assert_allclose(
        model.centres.points, repartitioned_model.centres.points, atol=1e-12
    )


@pytest.mark.parametrize(
    ("spends", "clusters"),
    [([], []), ([5.0, 5.0], [0, 0]), ([5.0, 9.0, 5.0, 9.0], [1, 0, 1, 0])],
)
def test_fewer_distinct_points_than_k_gives_one_cluster_per_point(
    spark, spends, clusters
):
    rfm_df = create_rfm_df(spark, [(1, 1, spend, None) for spend in spends])
    segments_pdf = to_pandas(
        build_segment_table(rfm_df, SegmentModel.by_clustering(rfm_df)), "customer_id"
    )
    assert list(segments_pdf.cluster_no) == clusters and not segments_pdf.pc2.any()


def test_segmentation_is_near_optimal_and_saved_model_reproduces_assignments(
    spark, sample_shop, tmp_path
):
    points, _ = load_features_and_labels(sample_shop)
    segments_df = segments.customer_segmentation(
        spark, sample_shop, str(tmp_path), clusters=4
    )
    assignments = to_pandas(segments_df, "customer_id").cluster_no.to_numpy()
    distances = squared_distances(
        points, np.array([points[assignments == i].mean(axis=0) for i in range(4)])
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 1.05 * compute_best_inertia(points, 4)
    assert (
        pq.read_table(tmp_path / "cluster_profiles")["customers"].to_pylist()
        == np.bincount(assignments).tolist()
    )
    reassigned_df = SegmentModel.load(OutputFolder(spark, str(tmp_path))).assign(
        segments_df, "again"
    )
    assert all(row.again == row.cluster_no for row in reassigned_df.collect())


def test_sweep_cost_and_cluster_sizes_match_saved_centres(spark, sample_shop, tmp_path):
    points, _ = load_features_and_labels(sample_shop)
    sweep_rows = segments.cluster_count_sweep(
        spark, sample_shop, str(tmp_path)
    ).collect()
    centres_pdf = pq.read_table(tmp_path / "centres_by_k").to_pandas()
    assert [row.k for row in sweep_rows] == list(range(2, 9))
    for row in sweep_rows:
        assignments = squared_distances(
            points, centres_pdf[centres_pdf.k == row.k][list(RFM_FEATURES)].to_numpy()
        ).argmin(axis=1)
        sizes = np.bincount(assignments)
        assert (row.customers, row.smallest_cluster, row.largest_cluster) == (
            len(points),
            min(sizes),
            max(sizes),
        )
        assert row.cost == pytest.approx(
            sum(
                size * points[assignments == i].var(axis=0).sum()
                for i, size in enumerate(sizes)
            )
        )
        assert row.cost <= 1.05 * compute_best_inertia(points, row.k)


def test_sweep_caps_k_at_distinct_point_count(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        invoice_lines=[make_line(customer=i, quantity=1 + i % 3) for i in range(9)],
    )
    assert [
        row.k for row in segments.cluster_count_sweep(spark, input_dir).collect()
    ] == [2, 3]


def test_refit_matches_lloyd_kmeans_initialised_from_label_means(spark, awkward_shop):
    points, labels = load_features_and_labels(awkward_shop)
    segment_ids = np.unique(labels[~np.isnan(labels)])
    centres, iterations = run_lloyd_kmeans(
        points,
        np.array([points[labels == label].mean(axis=0) for label in segment_ids]),
        1e-4,
    )
    distances = squared_distances(points, centres)
    result_pdf = to_pandas(segments.segment_refit(spark, awkward_shop), "customer_id")
    np.testing.assert_array_equal(result_pdf.old_segment, labels)
    np.testing.assert_array_equal(
        result_pdf.new_segment, segment_ids[distances.argmin(axis=1)]
    )
    np.testing.assert_allclose(
        result_pdf.distance, np.sqrt(distances.min(axis=1)), atol=1e-9
    )
    assert set(result_pdf["rounds"]) == {iterations}


def test_refit_and_migration_are_empty_without_labels(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        invoice_lines=[make_line()],
        invoice_feed=[],
        segment_labels=[(1, None), (2, 0)],
    )
    assert (
        segments.segment_refit(spark, input_dir).isEmpty()
        and segments.segment_migration(spark, input_dir).isEmpty()
    )


def test_segment_naming_has_no_limit_and_max_centres_is_configurable(spark):
    customers_df = create_rfm_df(spark, [(1, 1, 1.0 + i, i) for i in range(1500)])
    rfm_df = customers_df.drop("segment_no")
    with configured(spark, {MAX_CENTRES_SETTING: "100"}):
        names_df = (
            with_segment_names(rfm_df, customers_df)
            .groupBy("segment_name")
            .min("segment_no")
        )
        assert dict(names_df.collect()) == {
            "Champions": 1499,
            "Loyal Customers": 1,
            "At Risk": 0,
        }
        with pytest.raises(ValueError, match=MAX_CENTRES_SETTING):
            SegmentModel.from_labels(rfm_df, customers_df)
    assigned_df = SegmentModel.from_labels(rfm_df, customers_df).assign(
        customers_df, "nearest_no"
    )
    assert assigned_df.where("nearest_no != segment_no").isEmpty()


def test_points_are_cached_during_kmeans_and_unpersisted_afterwards(spark):
    customers_df = create_rfm_df(spark, make_separable_rfm_rows(5))
    calls = []
    original_cluster = kmeans._cluster

    def cluster_spy(points_df, initial_centres):
        calls.append((points_df, points_df.storageLevel.useMemory))
        return original_cluster(points_df, initial_centres)

    with mock.patch.object(kmeans, "_cluster", cluster_spy):
        SegmentModel.by_clustering(customers_df)
        refit(standardise(customers_df), customers_df)
    assert calls and all(
        was_cached and not points_df.storageLevel.useMemory
        for points_df, was_cached in calls
    )
