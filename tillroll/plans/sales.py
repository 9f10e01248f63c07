"""Jobs that report revenue by time, market and product."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.amounts import as_doubles
from tillroll.operators import cubes, sales
from tillroll.plans.inputs import load_cleaned_lines
from tillroll.settings import TOP_N
from tillroll.sources.tables import OutputFolder


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue, customer and order counts, and the first and last invoice dates."""
    return as_doubles(sales.headline_figures(load_cleaned_lines(spark, data_dir)))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue for each calendar month that has invoice lines."""
    return as_doubles(sales.monthly_revenue(load_cleaned_lines(spark, data_dir)))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily net revenue from the first to the last invoice date, filling missing days with 0."""
    return as_doubles(sales.compute_daily_revenue(load_cleaned_lines(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` countries by net revenue."""
    return as_doubles(
        sales.get_top_by_revenue(load_cleaned_lines(spark, data_dir), "country", n)
    )


def top_products(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` products by net revenue, grouped by description."""
    return as_doubles(
        sales.get_top_by_revenue(load_cleaned_lines(spark, data_dir), "description", n)
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each country's top ``n`` products and their share of its revenue."""
    return as_doubles(
        sales.get_top_products_by_country(load_cleaned_lines(spark, data_dir), n)
    )


def seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of the year by their mean revenue, to find the peak season."""
    return as_doubles(
        sales.rank_months_of_year(
            sales.monthly_revenue(load_cleaned_lines(spark, data_dir))
        )
    )


def market_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly revenue month over month and year over year."""
    return as_doubles(
        sales.compute_growth_by_country(load_cleaned_lines(spark, data_dir))
    )


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line count, order count and revenue by weekday and hour, for shift planning."""
    return as_doubles(
        sales.aggregate_by_hour_of_week(load_cleaned_lines(spark, data_dir))
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, customers and orders by country and month, with exact subtotals."""
    return as_doubles(cubes.build_exact_cube(load_cleaned_lines(spark, data_dir)))


def approx_kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write compact sketches per country and month, and use them to estimate the cube's distinct counts."""
    sketches = OutputFolder(spark, output_dir).write(
        "kpi_sketches", cubes.build_cell_sketches(load_cleaned_lines(spark, data_dir))
    )
    return as_doubles(cubes.build_cube_from_sketches(sketches))


def approx_active_customers(
    spark: SparkSession, data_dir: str, window_days: int = cubes.ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate the number of active customers in the trailing window ending on each day."""
    return as_doubles(
        cubes.estimate_active_customers(
            load_cleaned_lines(spark, data_dir), window_days
        )
    )
