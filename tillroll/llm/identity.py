"""Null and duplicate id handling for operators whose output is keyed by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, preferring the smallest non-null ``content_column`` value.

    Ids are checked for duplicates first, which avoids shuffling full rows when they are already unique.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter(F.col("count") > 1).count() == 0:
        return df
    sort_key = F.struct(
        F.col(content_column).isNull(),
        content_column,
        F.xxhash64(F.to_json(F.struct("*"))),
    )
    packed_df = df.select(
        F.col(id_column).alias("id"),
        F.struct("*").alias("row"),
        sort_key.alias("preference"),
    )
    return (
        packed_df.groupBy("id")
        .agg(F.min_by("row", "preference").alias("row"))
        .select("row.*")
    )
