"""Test on synthetic data that task sizes stay bounded and rows are not shuffled unnecessarily."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, assert_same_rows, configured
from tests.watching import watched
from tillroll.operators import baskets, cubes, forecasting, incremental, kmeans, returns
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.catalogue import JOBS
from tillroll.sources.journal import Journal
from tillroll.sources.tables import OutputFolder

SMALL_TASKS_CONF = {"spark.tillroll.linesPerTask": "100"}


class RawScanIntercepted(Exception):
    """Raised to abort a job at the first step that scans the raw lines. Holds that step's query plan."""


def raw_lines(spark, num_rows: int):
    """Generate distinct invoice lines, five per invoice, across 20 customers and 50 products."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "string(id div 5) AS invoice_no",
        "string(id % 50) AS stock_code",
        "concat('product ', id % 50) AS description",
        "2L AS quantity",
        "timestampadd(HOUR, id div 5, timestamp_ntz'2024-01-01') AS invoice_date",
        "1.5D AS unit_price",
        "id div 5 % 20 AS customer_id",
        "'Spain' AS country",
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("growth")
    raw_lines(spark, 15_000).write.parquet(f"{data_dir}/invoice_lines.parquet")
    spark.sql("SELECT 1L customer_id, 1 segment_no").write.parquet(
        f"{data_dir}/segment_labels.parquet"
    )
    spark.sql("SELECT '1' stock_code, 'Toy' category, 2D list_price").write.parquet(
        f"{data_dir}/product_catalog.parquet"
    )
    return str(data_dir)


def test_partition_size_stays_bounded_with_skewed_key_and_many_duplicates(spark):
    regular_df = raw_lines(spark, 500)
    skewed_df = raw_lines(spark, 2000).withColumns(
        {"customer_id": F.lit(7), "invoice_date": F.lit(None)}
    )
    duplicates_df = raw_lines(spark, 1).crossJoin(spark.range(50_000).select())
    with configured(spark, SMALL_TASKS_CONF | LARGE_DATA_CONF), watched(
        spark
    ) as metrics:
        partition_sizes = (
            clean_lines(regular_df.union(skewed_df).union(duplicates_df))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(size for _, size in partition_sizes) == 2500
    assert max(size for _, size in partition_sizes) < 600
    assert max(metrics.shuffled) < 2500


@pytest.mark.parametrize("lines_per_task", [500_000, 400])
def test_recommendation_scores_are_aggregated_before_shuffle(spark, lines_per_task):
    # Every product is paired with the same ten offers. Customer 0 bought 50 products; 1000 others bought one each.
    pairs_df = spark.range(1000).selectExpr(
        "string(id div 10) AS product_a",
        "concat('offer ', id % 10) AS product_b",
        "5 + id % 10 AS shared_baskets",
    )
    lines_df = spark.range(1050).selectExpr(
        "string(if(id < 50, 0, id)) AS customer_id",
        "string(id % 100) AS description",
        "1 quantity",
        "1 unit_price",
    )
    with configured(
        spark, LARGE_DATA_CONF | {"spark.tillroll.linesPerTask": lines_per_task}
    ), watched(spark) as metrics:
        offers = baskets.recommend_products(
            lines_df, pairs_df, lines_df.select("customer_id").distinct(), offers=1
        ).toArrow()
    assert_same_rows(
        offers,
        [
            ("0", 1, "offer 9", 700),
            *((str(i), 1, "offer 9", 14) for i in range(50, 1050)),
        ],
    )
    assert max(metrics.shuffled) <= 2000


def test_history_is_shuffled_once_and_not_reshuffled_for_new_batch(spark, tmp_path):
    journal = Journal(OutputFolder(spark, str(tmp_path)))
    feed_df = (
        raw_lines(spark, 5005)
        .filter("invoice_no in ('0', '999', '1000')")
        .withColumn("batch_no", F.lit(1))
    )
    with configured(spark, LARGE_DATA_CONF), watched(spark) as metrics:
        incremental.load_history(journal, raw_lines(spark, 5000))
        incremental.apply_deliveries(journal, feed_df)
    assert_same_rows(
        incremental.read_stored_lines(journal).groupBy("first_batch").count(),
        [(None, 5000), (1, 5)],
    )
    assert sum(metrics.shuffled) < 5500


def test_unreturned_purchases_are_not_reshuffled(spark):
    returns_df = raw_lines(spark, 1).withColumns(
        {"invoice_no": F.lit("C0"), "quantity": F.lit(-1)}
    )
    with configured(spark, LARGE_DATA_CONF), watched(spark) as metrics:
        net_purchases_df = returns.match_returns(
            clean_lines(raw_lines(spark, 5000).union(returns_df))
        ).kept_purchases
        assert_same_rows(
            net_purchases_df.groupBy(F.col("units_left").cast("int")).count(),
            [(1, 1), (2, 4999)],
        )
    assert [row_count for row_count in metrics.shuffled if row_count > 200] == [5001]


def test_kmeans_restarts_do_not_multiply_task_count(spark):
    features_df = spark.range(300).selectExpr(
        "string(id) AS customer_id",
        "double(id % 2) AS recency_z",
        "0D AS frequency_z",
        "0D AS monetary_z",
    )
    with configured(spark, {"spark.tillroll.rowsPerTask": "10"}), watched(
        spark
    ) as metrics:
        clusterings = kmeans.fit_best_clusterings(features_df, [2])
    assert clusterings[2].sizes.tolist() == [150, 150]
    assert metrics.most_tasks <= max(30, spark.sparkContext.defaultParallelism)


def test_cube_does_not_shuffle_orders_per_grain(spark):
    with watched(spark) as metrics:
        cube_rows = cubes.build_exact_cube(
            raw_lines(spark, 5000).withColumn("total_sales", F.lit(3))
        ).collect()
    assert [tuple(row)[3:] for row in cube_rows if row.grain == "total"] == [
        (15_000, 20, 1000)
    ]
    assert max(metrics.shuffled) <= 1000


def test_backtest_does_not_shuffle_observations_per_cutoff(spark):
    # Each series has one day per partition, so map-side aggregation does not shrink the shuffle.
    observations_df = spark.range(200, numPartitions=20).selectExpr(
        "id % 10 AS product",
        "date_add(date'2024-01-01', int(id div 10)) AS ds",
        "1 AS y",
    )
    with watched(spark) as metrics:
        assert (
            len(forecasting.backtest(observations_df, ["product"], horizon=1).collect())
            == 30
        )
    assert max(metrics.shuffled) <= 200


def test_basket_items_are_deduplicated_for_best_sellers_and_long_tail(spark):
    lines_df = raw_lines(spark, 250)
    with mock.patch.object(baskets, "BROADCAST_PRODUCTS", 23):
        pairs_df = baskets.find_frequent_pairs(
            lines_df.union(lines_df.filter("int(invoice_no) < 25")), slice_products=6
        )
    pair_stats_df = pairs_df.groupBy(
        "shared_baskets", "baskets_a", "baskets_b", "lift"
    ).count()
    assert_same_rows(pair_stats_df, [(5, 5, 5, 10.0, 100)])
