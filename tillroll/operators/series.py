"""Daily time series: DataFrames of date ``ds`` and value ``y``, with one series per ``group_cols`` combination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_date(series: DataFrame) -> Column:
    """Return the latest date across all series as a constant column."""
    return F.date_from_unix_date(
        F.lit(series.agg(F.unix_date(F.max("ds"))).first()[0]).cast("int")
    )


def fill_date_gaps(
    observed: DataFrame,
    end_date: Column,
    group_cols: Sequence[str] = (),
    horizon: int = 0,
) -> DataFrame:
    """Expand each series to one row per day from its first date to ``end_date``, plus ``horizon`` future days.

    ``y`` is 0 on past days without an observation, and null on the days marked ``is_future``.
    """
    start_dates = observed.groupBy(*group_cols).agg(F.min("ds").alias("first_day"))
    date_spine = start_dates.select(
        *group_cols,
        F.explode(F.sequence("first_day", F.date_add(end_date, horizon))).alias("ds")
    )
    is_future = F.col("ds") > end_date
    return date_spine.join(observed, [*group_cols, "ds"], "left").select(
        *group_cols,
        "ds",
        is_future.alias("is_future"),
        F.when(~is_future, F.coalesce("y", F.lit(0))).alias("y")
    )
