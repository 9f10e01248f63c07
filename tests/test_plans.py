"""Test that physical plans keep the properties needed to scale to large, skewed tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import SKEWED_DATA_CONF, configured
from tillroll.operators.joins import join_lookup
from tillroll.plans import sales
from tillroll.plans.catalogue import JOBS
from tillroll.plans.cleaning import clean_transactions
from tillroll.plans.inputs import CLEANED_LINES_SETTING


def plan_of(frame) -> str:
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plans_of(spark, sample_shop):
    """Provide a function that runs a job and returns the physical plans of its checkpoints, writes and result."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write_parquet = DataFrameWriter.parquet

    def capture_plans(job) -> str:
        captured_dfs = []

        def spy_checkpoint(frame):
            captured_dfs.append(frame)
            return original_checkpoint(frame)

        def spy_write_parquet(writer, *args, **kwargs):
            captured_dfs.append(writer._df)
            original_write_parquet(writer, *args, **kwargs)

        with (
            configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
            mock.patch.object(df_class, "checkpoint", spy_checkpoint),
            mock.patch.object(DataFrameWriter, "parquet", spy_write_parquet),
        ):
            result_df = job(spark, sample_shop)
            result_df.collect()
            return "\n".join(map(plan_of, [*captured_dfs, result_df]))

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "daily_sales",
        "segment_monthly_sales",
        "cross_sell_offers",
        "forecast_by_country",
    ],
)
def test_lines_are_scanned_once_without_cross_joins_or_row_wise_udfs(plans_of, name):
    plans = plans_of(JOBS[name])
    assert len(re.findall(r"FileScan.*invoice_lines", plans)) == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )


def test_filters_are_pushed_down_to_scan(plans_of):
    assert re.search(
        r"PushedFilters: \[IsNotNull\((customer_id|invoice_date)\), IsNotNull",
        plans_of(sales.monthly_sales),
    )


def test_reports_prune_columns_of_stored_cleaned_table(
    spark, sample_shop, plans_of, tmp_path
):
    clean_transactions(spark, sample_shop, str(tmp_path))
    with configured(spark, {CLEANED_LINES_SETTING: str(tmp_path)}):
        assert (
            "ReadSchema: struct<country:string,total_sales:decimal(37,8)>"
            in plans_of(sales.top_countries)
        )
        with pytest.raises(ValueError, match="cleaned from .*, not from .*elsewhere"):
            sales.top_countries(spark, str(tmp_path / "elsewhere"))


def test_top_n_ranking_uses_partial_window_group_limit(plans_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plans_of(sales.top_products_by_country)
    )


def test_lookup_uses_broadcast_join_when_small_and_skew_join_otherwise(spark):
    skewed_df = spark.range(60_000, numPartitions=6).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = skewed_df.groupBy("key").count()
    assert "BroadcastHashJoin" in plan_of(join_lookup(skewed_df, lookup_df, "key"))

    with configured(spark, SKEWED_DATA_CONF):
        totals_df = join_lookup(skewed_df, lookup_df, "key").agg(
            F.count("count"), F.sum("id")
        )
        assert tuple(totals_df.collect()[0]) == (60_000, sum(range(60_000)))
        assert "skew=true" in plan_of(totals_df)
