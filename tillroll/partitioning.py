"""Partitioning helpers that bound task size for large aggregations and iterative model training."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.settings import SEED, get_positive_int_conf
from tillroll.workspace import checkpoint

ROWS_PER_TASK_SETTING = "spark.tillroll.rowsPerTask"
ROWS_PER_TASK = 50_000
LINES_PER_TASK_SETTING = "spark.tillroll.linesPerTask"
LINES_PER_TASK = 500_000
# Above this many shuffle partitions, Spark sorts the input and so spills. Tasks may grow somewhat to avoid that.
MAX_UNSORTED_PARTITIONS = 200
MAX_TASK_SIZE_FACTOR = 4
SAMPLE_ROWS_PER_TASK = 100


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """The tasks that ``count`` rows need to be grouped in memory, by ``spark.tillroll.linesPerTask``."""
    target_tasks = row_count / get_positive_int_conf(
        spark, LINES_PER_TASK_SETTING, LINES_PER_TASK
    )
    num_tasks = max(
        min(target_tasks, MAX_UNSORTED_PARTITIONS), target_tasks / MAX_TASK_SIZE_FACTOR
    )
    return max(math.ceil(num_tasks), spark.sparkContext.defaultParallelism)


def repartition_for_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition into enough partitions for the current or expected ``row_count``. ``keys`` must not be skewed."""
    return df.repartition(estimate_task_count(df.sparkSession, row_count), *keys)


@dataclass(frozen=True)
class Layout:
    """A partitioning plan for a high-cardinality aggregation whose keys may be skewed.

    By default, Spark partially aggregates each input file before the shuffle, which buffers and spills nearly all of
    its rows for no benefit. This plan repartitions first. Only the hot keys (``crowded``), each large enough to fill a
    task, use Spark's default aggregation.
    """

    keys: Sequence[str]
    tasks: int
    crowded: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], weight: int = 1) -> "Layout":
        """Size the tasks from a sample of the keys, counting each row ``weight`` times. Affects performance only."""
        task_size = get_positive_int_conf(
            df.sparkSession, LINES_PER_TASK_SETTING, LINES_PER_TASK
        )
        rate = min(1.0, SAMPLE_ROWS_PER_TASK * weight / task_size)
        key_hash = F.xxhash64(*keys).alias("key")
        sizes = (
            df.select(*keys)
            .sample(rate, SEED)
            .groupBy(key_hash)
            .agg((F.count("*") * weight / rate).alias("size"))
        )
        total, hot_keys = sizes.agg(
            F.sum("size"),
            F.collect_list(F.when(F.col("size") > task_size, F.col("key"))),
        ).first()
        return cls(
            keys,
            estimate_task_count(df.sparkSession, round(total or 0)),
            sorted(hot_keys),
        )

    def group(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        by_range: bool = False,
    ) -> DataFrame:
        """Apply an aggregation that groups by the keys and any extra columns. ``by_range`` uses range partitioning."""
        is_hot_key = F.xxhash64(*self.keys).isin(self.crowded)
        non_skewed = df.filter(~is_hot_key) if self.crowded else df
        repartition = (
            non_skewed.repartitionByRange if by_range else non_skewed.repartition
        )
        aggregated = aggregate(repartition(self.tasks, *self.keys))
        return (
            aggregated.union(aggregate(df.filter(is_hot_key)))
            if self.crowded
            else aggregated
        )


def repartition_deterministically(
    df: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Store training rows in partitions and an order that depend only on the rows and ``spark.tillroll.rowsPerTask``.

    MLlib's seeds repeat a fit only for the same layout.
    """
    num_partitions = math.ceil(
        row_count
        / get_positive_int_conf(df.sparkSession, ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    )
    return checkpoint(
        df.repartition(max(1, num_partitions), *keys).sortWithinPartitions(*keys)
    )


@contextmanager
def in_memory(stored: DataFrame) -> Iterator[DataFrame]:
    """Cache a materialised DataFrame within a ``with`` block. A lost executor's partitions are re-read from storage."""
    try:
        yield stored.persist()
    finally:
        stored.unpersist()
