"""Customer lifetime value (CLV), defined as net spend to date, and its distribution."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import safe_divide
from tillroll.functions.literals import array_literal
from tillroll.operators.ranking import add_row_numbers, compute_running_sums, get_top_n
from tillroll.operators.sales import aggregate_revenue
from tillroll.schema import MONEY
from tillroll.settings import TOP_N

# The rank error of an approximate percentile is at most 1/10,000 of the customer count.
PERCENTILE_ACCURACY = 10_000


def compute_lifetime_values(lines: DataFrame) -> DataFrame:
    """Compute ``clv`` for every customer with positive net spend."""
    return (
        aggregate_revenue(lines, "customer_id")
        .withColumnRenamed("total_sales", "clv")
        .filter(F.col("clv") > 0)
    )


def get_top_customers(clv_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` customers by CLV, breaking ties by customer id in string order."""
    return get_top_n(clv_df, _clv_desc_order(), n).select("customer_id", "place", "clv")


def rank_customers_by_clv(clv_df: DataFrame) -> DataFrame:
    """Rank all customers by descending CLV and add cumulative revenue and cumulative revenue share."""
    running_sums = compute_running_sums(
        clv_df,
        _clv_desc_order(),
        place=F.lit(1).cast("long"),
        running_clv=F.col("clv").cast(MONEY),
    )
    return running_sums.rows.withColumn(
        "running_share",
        safe_divide("running_clv", F.lit(running_sums.totals["running_clv"])),
    )


def summarise_clv(clv_df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact, linearly interpolated quartiles of CLV.

    The quartiles come from a distributed ranking, because ``F.percentile`` collects all values in a single task.
    """
    ranked_df, customer_count = add_row_numbers(clv_df, ["clv", "customer_id"])
    clv = F.col("clv").cast("double")

    def quantile(fraction: float) -> Column:
        position = 1 + fraction * (customer_count - 1)
        lower, upper = (
            F.max(F.when(F.col("place") == rank, clv))
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position % 1)

    return ranked_df.agg(
        F.count("*").alias("customers"),
        safe_divide(F.sum("clv"), F.count("*")).alias("mean_clv"),
        F.stddev_samp(clv).alias("std_clv"),
        F.min(clv).alias("min_clv"),
        quantile(0.25).alias("q1_clv"),
        quantile(0.5).alias("median_clv"),
        quantile(0.75).alias("q3_clv"),
        F.max(clv).alias("max_clv"),
    )


def estimate_clv_percentiles(clv_df: DataFrame) -> DataFrame:
    """Estimate every integer percentile of CLV from a mergeable sketch, without sorting; 0 and 100 are exact."""
    clv = F.col("clv").cast("double")
    fractions = array_literal([percent / 100 for percent in range(1, 100)], "double")
    approx_percentiles = F.percentile_approx(clv, fractions, PERCENTILE_ACCURACY)
    summary_df = clv_df.agg(
        F.count("*").alias("customers"),
        F.concat(F.array(F.min(clv)), approx_percentiles, F.array(F.max(clv))).alias(
            "percentiles"
        ),
    )
    exploded_df = summary_df.select(
        "customers", F.posexplode("percentiles").alias("percent_no", "clv")
    )
    return exploded_df.select("percent_no", "customers", "clv")


def _clv_desc_order() -> list[Column]:
    return [F.desc("clv"), F.asc("customer_id")]
