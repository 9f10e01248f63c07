"""Demand metrics per product. Products are keyed by exact description, since several stock codes can share a name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import safe_divide, sum_where
from tillroll.functions.dates import invoice_day
from tillroll.operators.cleaning import (
    filter_dated_lines,
    is_purchase,
    filter_purchases,
)
from tillroll.schema import require_columns
from tillroll.workspace import checkpoint, stage

NOVEMBER = 11


def aggregate_returns_by_product(lines: DataFrame) -> DataFrame:
    """Aggregate sold and returned units and revenue per product. ``net_sales`` also includes price corrections."""
    require_columns(lines, "description", "quantity", "unit_price", "total_sales")
    is_return = (F.col("quantity") < 0) & (F.col("unit_price") > 0)
    totals_df = lines.groupBy("description").agg(
        sum_where(is_purchase(), "quantity").alias("sold_units"),
        sum_where(is_purchase(), "total_sales").alias("gross_sales"),
        sum_where(is_return, -F.col("quantity")).alias("returned_units"),
        sum_where(is_return, -F.col("total_sales")).alias("returned_sales"),
        F.sum("total_sales").alias("net_sales"),
    )
    return totals_df.withColumn(
        "return_rate", safe_divide("returned_units", "sold_units")
    )


def aggregate_daily_units(lines: DataFrame) -> DataFrame:
    """Sum purchased units ``y`` per product for each day ``ds`` with sales, staging the result to avoid recomputation."""
    require_columns(lines, "description")
    return stage(
        filter_dated_lines(filter_purchases(lines))
        .groupBy("description", invoice_day())
        .agg(F.sum("quantity").alias("y"))
    )


def compute_november_uplift(lines: DataFrame) -> DataFrame:
    """Compute each product's ratio of mean daily units in November to mean daily units in the rest of the date range."""
    require_columns(lines, "description")
    in_november = F.month(invoice_day()) == NOVEMBER
    products_df = checkpoint(
        filter_dated_lines(filter_purchases(lines))
        .groupBy("description")
        .agg(
            sum_where(in_november, "quantity").alias("november_units"),
            sum_where(~in_november, "quantity").alias("other_units"),
            F.min(invoice_day()).alias("first_day"),
            F.max(invoice_day()).alias("last_day"),
        )
    )
    date_range_df = products_df.agg(
        F.sequence(F.min("first_day"), F.max("last_day")).alias("days")
    )
    months_df = date_range_df.select(F.explode("days").alias("day")).select(
        F.month("day").alias("month")
    )
    november_days, other_days = months_df.agg(
        F.count_if(F.col("month") == NOVEMBER), F.count_if(F.col("month") != NOVEMBER)
    ).first()
    november_daily = safe_divide("november_units", F.lit(november_days))
    return products_df.filter(F.col("november_units") > 0).select(
        "description",
        "november_units",
        "other_units",
        november_daily.alias("november_daily"),
        safe_divide(
            november_daily, safe_divide("other_units", F.lit(other_days))
        ).alias("uplift"),
    )
