"""Running aggregates over skewed groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import stage


def aggregate_preceding_rows(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    **exprs: Column
) -> DataFrame:
    """Add a column per named expression, aggregated over the group's preceding rows (null if there are none).

    ``agg_func`` must be able to merge its own partial results, like ``F.sum`` and ``F.max``. Rows are split into range
    partitions of roughly equal size, regardless of group boundaries. When a group spans partitions, each part starts
    with a carry-in row holding the aggregate of the earlier parts. Each window therefore processes at most one range
    partition, or one row per range partition.
    """
    partitioned_df = stage(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumns(exprs)

    def build_preceding_aggs(window: Window) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for name in exprs
        }

    carry_in_df = (
        partitioned_df.groupBy(group_col, "_range")
        .agg(*(agg_func(name).alias(name) for name in exprs))
        .withColumns(
            build_preceding_aggs(Window.partitionBy(group_col).orderBy("_range"))
        )
        .dropna(how="all", subset=list(exprs))
    )
    return (
        partitioned_df.withColumn("_own", F.lit(True))
        .unionByName(
            carry_in_df.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            build_preceding_aggs(
                Window.partitionBy(group_col, "_range").orderBy("_own", *order_cols)
            )
        )
        .filter("_own")
        .drop("_range", "_own")
    )
