"""Test distributed ranking, running sums, random splits and exact rounding."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, assert_same_rows, configured, to_pandas
from tillroll.functions.amounts import mean_to_cents
from tillroll.operators.ranking import compute_running_sums
from tillroll.operators.sampling import assign_folds, train_test_split, sample_per_group
from tillroll.sources.tables import create_small_dataframe


def customers(spark, num_rows: int, num_partitions: int = 2):
    return spark.range(num_rows, numPartitions=num_partitions).select(
        F.col("id").cast("string").alias("customer_id"), "id"
    )


def test_running_sums_are_exact_across_range_partitions(spark):
    rng = random.Random(5)
    amounts = [Decimal(rng.randrange(-(10**20), 10**20)).scaleb(-8) for _ in range(300)]
    input_df = create_small_dataframe(
        spark, enumerate(amounts), "key int, amount decimal(37, 8)"
    )
    with configured(spark, LARGE_DATA_CONF):
        running_sums = compute_running_sums(
            input_df, [F.desc("key")], place=F.lit(1), so_far=F.col("amount")
        )
        rows = running_sums.rows.orderBy("place").collect()
    assert [(row.place, row.so_far) for row in rows] == list(
        enumerate(accumulate(reversed(amounts)), 1)
    )
    assert running_sums.totals == {"place": 300, "so_far": sum(amounts)}


def test_half_even_rounding_of_means_is_exact_near_ties(spark):
    ties = [
        (Decimal(mean) * count, count)
        for mean in ("0.125", "0.135", "0", "1234567.005")
        for count in (1, 3, 10**9)
    ]
    cases = [
        (max(total + Decimal(offset).scaleb(-8), 0), count)
        for total, count in ties
        for offset in (-1, 0, 1)
    ]
    input_df = create_small_dataframe(spark, cases, "total decimal(38, 8), count long")
    actual = [
        mean
        for (mean,) in input_df.select(
            mean_to_cents(F.col("total"), F.col("count"))
        ).collect()
    ]
    assert actual == [round(Fraction(total) / count, 2) for total, count in cases]


@pytest.mark.parametrize(
    ("count", "fraction", "held_out"),
    [(0, 0.2, 0), (1, 0.2, 1), (11, 0.2, 3), (100, 0.07, 7)],
)
def test_holdout_size_is_exact_fraction_rounded_up(spark, count, fraction, held_out):
    rows = train_test_split(customers(spark, count), fraction).collect()
    assert (
        len(rows) == count and sum(row.split_name == "test" for row in rows) == held_out
    )
    assert all(
        (row.train_rows, row.test_rows) == (count - held_out, held_out) for row in rows
    )


def test_split_is_uniform_and_depends_only_on_ids(spark):
    split_pdf = to_pandas(train_test_split(customers(spark, 2000)), "id")
    with configured(spark, LARGE_DATA_CONF):
        assert split_pdf.equals(
            to_pandas(
                train_test_split(customers(spark, 2000, 7).orderBy(F.desc("id"))), "id"
            )
        )
    assert (
        (split_pdf.split_name == "test")
        .groupby(split_pdf.id // 1000)
        .mean()
        .between(0.15, 0.25)
        .all()
    )


def test_fold_sizes_are_balanced(spark):
    assert_same_rows(
        assign_folds(customers(spark, 100), 3).groupBy("fold_no").count(),
        [(0, 33), (1, 34), (2, 33)],
    )


def test_sample_per_group_has_exact_size_and_is_independent_of_partitioning(spark):
    sample_dfs = [
        sample_per_group(
            customers(spark, 1005, num_partitions).withColumn("few", F.col("id") < 5),
            "few",
            200,
        )
        for num_partitions in (1, 6)
    ]
    assert_same_rows(*sample_dfs)
    sample_pdf = to_pandas(sample_dfs[0], "id")
    assert sample_pdf.few.value_counts().to_dict() == {False: 200, True: 5}
    assert sample_pdf[~sample_pdf.few].id.mean() == pytest.approx(505, abs=60)
