"""Skew-tolerant join between two tables that both scale with the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_to_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table aggregated by the join key, allowing skewed keys to be split across tasks.

    Adaptive query execution splits a skewed key only if each side has its own shuffle, but a plain join would reuse
    the aggregation's shuffle. Wrapping the key in a struct prevents that. Unlike ``join_lookup``, this materialises
    nothing and always shuffles ``df``. ``totals`` must not contain a null key.
    """
    struct_key = F.struct(key)
    return (
        df.withColumn("_key", struct_key)
        .join(totals.withColumn("_key", struct_key).drop(key), "_key", how)
        .drop("_key")
    )
