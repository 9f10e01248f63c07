"""KPI cubes by country and month with subtotals, computed exactly or from mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.dates import invoice_day, invoice_month
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.operators.sales import aggregate_revenue
from tillroll.partitioning import repartition_for_row_count
from tillroll.schema import require_columns
from tillroll.settings import validate_count
from tillroll.workspace import checkpoint, stage

# A sketch has 2**14 registers: at most 16 KB, for a standard error of 0.8%.
SKETCH_PRECISION = 14
ACTIVE_WINDOW_DAYS = 30

_CUBE_DIMENSIONS = ("country", "invoice_month")
# Ordered by grouping id.
_GRAINS = (_CUBE_DIMENSIONS, ("country",), ("invoice_month",), ())


def build_exact_cube(lines: DataFrame) -> DataFrame:
    """Compute revenue and exact customer and order counts by country and month, by country, by month and overall."""
    require_columns(lines, "invoice_date")
    orders_df = stage(
        aggregate_revenue(
            lines, "country", invoice_month(), "customer_id", "invoice_no"
        )
    )
    cells_df = aggregate_revenue(orders_df, *_CUBE_DIMENSIONS)
    row_count = orders_df.count()
    for col_name in ("customer_id", "invoice_no"):
        non_null_df = orders_df.filter(F.col(col_name).isNotNull())
        cells_df = cells_df.unionByName(
            _count_first_occurrences(non_null_df, row_count, col_name),
            allowMissingColumns=True,
        )
    return _aggregate_all_grains(
        cells_df,
        sum_or_zero("total_sales").alias("total_revenue"),
        _distinct_count("customer_id").alias("unique_customers"),
        _distinct_count("invoice_no").alias("total_orders"),
    )


def build_cell_sketches(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and bounded-size HLL sketches per country and month, including null keys, for any rollup."""
    require_columns(
        lines, "invoice_no", "invoice_date", "customer_id", "country", "total_sales"
    )
    return lines.groupBy("country", invoice_month()).agg(
        F.sum("total_sales").alias("total_sales"),
        _hll_sketch("customer_id").alias("customers"),
        _hll_sketch("invoice_no").alias("orders"),
    )


def build_cube_from_sketches(cells_df: DataFrame) -> DataFrame:
    """Build the rows of ``build_exact_cube`` with approximate counts, using only ``build_cell_sketches`` output."""
    return _aggregate_all_grains(
        cells_df,
        sum_or_zero("total_sales").alias("total_revenue"),
        _estimate_distinct_count("customers").alias("approx_customers"),
        _estimate_distinct_count("orders").alias("approx_orders"),
    )


def estimate_active_customers(
    lines: DataFrame, window_days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Compute exact revenue and approximate distinct customers over the trailing window ending on each day.

    Lines are aggregated into one sketch per day; only those daily sketches are exploded across overlapping windows.
    """
    validate_count("window_days", window_days, 1)
    require_columns(lines, "invoice_date", "customer_id", "total_sales")
    daily_df = checkpoint(
        filter_dated_lines(lines)
        .groupBy(invoice_day())
        .agg(
            F.sum("total_sales").alias("total_sales"),
            _hll_sketch("customer_id").alias("customers"),
        )
    )
    rolling_df = (
        daily_df.withColumn(
            "ds", F.explode(F.sequence("ds", F.date_add("ds", window_days - 1)))
        )
        .groupBy("ds")
        .agg(
            F.sum("total_sales").alias("window_sales"),
            _estimate_distinct_count("customers").alias("approx_customers"),
        )
    )
    calendar_df = daily_df.agg(
        F.sequence(F.min("ds"), F.max("ds")).alias("span")
    ).select(F.explode("span").alias("ds"))
    return calendar_df.join(rolling_df, "ds", "left").fillna(0)


def _count_first_occurrences(
    orders_df: DataFrame, row_count: int, col_name: str
) -> DataFrame:
    """Count, per cube cell and grain, the values of ``col_name`` whose first occurrence in the group is in that cell.

    The result holds an array in ``col_name`` with one count per grain. Unlike distinct counts, these are additive.
    Each value is deduplicated to one row per cell, regardless of how many orders it has.
    """
    distinct_df = repartition_for_row_count(
        orders_df.select(*_CUBE_DIMENSIONS, col_name).distinct(), row_count, col_name
    )
    is_first_flags = (
        F.row_number().over(
            Window.partitionBy(col_name, *grain).orderBy(*_CUBE_DIMENSIONS)
        )
        == 1
        for grain in _GRAINS
    )
    counts = (
        F.count_if(F.col("first")[grouping_id]) for grouping_id in range(len(_GRAINS))
    )
    return (
        distinct_df.withColumn("first", F.array(*is_first_flags))
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(F.array(*counts).alias(col_name))
    )


def _distinct_count(col_name: str) -> Column:
    return F.array(
        *(
            sum_or_zero(F.col(col_name)[grouping_id])
            for grouping_id in range(len(_GRAINS))
        )
    )[F.grouping_id().cast("int")]


def _aggregate_all_grains(cells_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate at all four grains. A null country or month is included only where that dimension is rolled up."""
    # Grouping sets return no rows for empty input; an all-null row keeps the grand total without affecting any metric.
    cells_df = cells_df.unionByName(
        cells_df.sparkSession.range(1, numPartitions=1).select(),
        allowMissingColumns=True,
    )
    by_country = F.grouping("country") == 0
    by_month = F.grouping("invoice_month") == 0
    grain = (
        F.when(
            by_country & F.col("country").isNull()
            | by_month & F.col("invoice_month").isNull(),
            None,
        )
        .when(by_country & by_month, "country_month")
        .when(by_country, "country")
        .when(by_month, "month")
        .otherwise("total")
    )
    cube_df = cells_df.cube("country", "invoice_month").agg(
        *agg_exprs, grain.alias("grain")
    )
    return cube_df.filter(F.col("grain").isNotNull()).select(
        "grain", *cube_df.columns[:-1]
    )


def _hll_sketch(col_name: str) -> Column:
    # Hash the values first: HLL sketches ignore empty strings, which are valid values here.
    return F.hll_sketch_agg(F.xxhash64(col_name), SKETCH_PRECISION)


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col, True))
