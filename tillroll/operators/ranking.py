"""Rankings and running sums that avoid moving a whole table or large group into a single partition."""

from collections.abc import Sequence
from decimal import localcontext
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.literals import array_literal
from tillroll.settings import validate_count
from tillroll.workspace import checkpoint

SortOrder = Sequence[Column | str]


class RunningSums(NamedTuple):
    """A DataFrame with running sum columns, and the grand total of each."""

    rows: DataFrame
    totals: dict


def get_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank as ``place``. Each task keeps only its local top ``n``."""
    validate_count("n", n, 1)
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank as ``place``. Spark limits each group before the shuffle."""
    validate_count("n", n, 1)
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def compute_running_sums(
    df: DataFrame, order_by: SortOrder, **exprs: Column
) -> RunningSums:
    """Add a running sum column for each named expression, including the current row. The sort order must have no ties.

    Rows are range-partitioned into roughly equal sizes. Each partition is summed independently and offset by the total
    of the preceding partitions. Only the partition totals, one row per shuffle partition, are collected to the driver.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumns(
            {"_range": F.spark_partition_id(), **exprs}
        )
    )
    partition_totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in exprs)
    )
    partition_totals = {row["_range"]: row for row in partition_totals_df.collect()}
    partition_ids = range(max(partition_totals, default=0) + 1)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    running_sums, totals = {}, {}
    for name in exprs:
        data_type = partitioned_df.schema[name].dataType.simpleString()
        with localcontext(prec=60):
            offsets = list(
                accumulate(
                    (
                        partition_totals[i][name] if i in partition_totals else 0
                        for i in partition_ids
                    ),
                    initial=0,
                )
            )
        offset = array_literal(offsets, data_type)[F.col("_range")]
        running_sums[name] = offset + F.sum(name).over(running_window).cast(data_type)
        totals[name] = offsets[-1]
    return RunningSums(partitioned_df.withColumns(running_sums).drop("_range"), totals)


def add_row_numbers(df: DataFrame, order_by: SortOrder) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based row number as ``place``, and the row count. The sort order must have no ties."""
    result = compute_running_sums(df, order_by, place=F.lit(1).cast("long"))
    return result.rows, result.totals["place"]
