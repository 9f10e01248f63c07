"""Revenue reports over cleaned lines. Revenue is net of returns, so any figure may be zero or negative."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import exact_difference, safe_divide, sum_or_zero
from tillroll.functions.dates import invoice_day, invoice_month, month_index, weekday_no
from tillroll.operators.cleaning import filter_dated_lines
from tillroll.operators.ranking import get_top_n, get_top_n_per_group
from tillroll.operators.series import get_max_date, fill_date_gaps
from tillroll.schema import require_columns
from tillroll.settings import TOP_N
from tillroll.workspace import checkpoint

HOURS_PER_WEEK = 7 * 24


def aggregate_revenue(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``total_sales`` by the given keys."""
    require_columns(
        lines, *(key for key in keys if isinstance(key, str)), "total_sales"
    )
    return lines.groupBy(*keys).agg(F.sum("total_sales").alias("total_sales"))


def headline_figures(lines: DataFrame) -> DataFrame:
    """Return one row of KPIs: net revenue, exact customer and order counts, and the first and last date."""
    require_columns(lines, "invoice_no", "invoice_date", "customer_id", "total_sales")
    return lines.agg(
        sum_or_zero("total_sales").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("invoice_no").alias("total_orders"),
        F.min(invoice_day()).alias("first_date"),
        F.max(invoice_day()).alias("last_date"),
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate revenue by calendar month, omitting months with no lines."""
    return aggregate_revenue(filter_dated_lines(lines), invoice_month())


def aggregate_trading_day_revenue(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate revenue ``y`` for each date ``ds`` that has lines, and checkpoint the result."""
    return checkpoint(
        aggregate_revenue(
            filter_dated_lines(lines), *group_cols, invoice_day()
        ).withColumnRenamed("total_sales", "y")
    )


def compute_daily_revenue(lines: DataFrame) -> DataFrame:
    """Return revenue ``y`` for every date ``ds`` from the first line to the last, filling gaps with 0."""
    observed = aggregate_trading_day_revenue(lines)
    return fill_date_gaps(observed, get_max_date(observed)).drop("is_future")


def get_top_by_revenue(lines: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` non-null values of ``key`` by revenue, breaking ties by value."""
    require_columns(lines, key)
    totals = aggregate_revenue(lines.filter(F.col(key).isNotNull()), key)
    return get_top_n(totals, [F.desc("total_sales"), key], n).select(
        key, "place", "total_sales"
    )


def get_top_products_per_group(
    totals: DataFrame, group_col: str, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` products per group, given revenue totals by group and description."""
    top_products = get_top_n_per_group(
        totals, group_col, [F.desc("total_sales"), "description"], n
    )
    return top_products.select(group_col, "description", "place", "total_sales")


def get_top_products_by_country(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` products per country, with their share of the country's revenue."""
    require_columns(lines, "country")
    totals = checkpoint(
        aggregate_revenue(
            lines.filter(F.col("country").isNotNull()), "country", "description"
        )
    )
    country_totals = aggregate_revenue(totals, "country").withColumnRenamed(
        "total_sales", "country_sales"
    )
    top_products = get_top_products_per_group(totals, "country", n).join(
        country_totals, "country"
    )
    return top_products.withColumn(
        "country_share", safe_divide("total_sales", "country_sales")
    ).drop("country_sales")


def rank_months_of_year(monthly: DataFrame) -> DataFrame:
    """Rank the months of the year by mean revenue across years; ties share a rank."""
    sums = monthly.groupBy(F.month("invoice_month").alias("month_of_year")).agg(
        F.count("*").alias("years_seen"), F.sum("total_sales").alias("total_sales")
    )
    total = F.col("total_sales")
    years = F.col("years_seen")
    # Decimal division at this precision keeps only six decimal places, so sort by the integer part, then the fraction.
    rank_window = Window.orderBy(
        ((total - total % years) / years).desc(), (total % years / years).desc()
    )
    return sums.select(
        "month_of_year",
        years,
        safe_divide(total, years).alias("avg_sales"),
        F.rank().over(rank_window).alias("place"),
    )


def compute_growth_by_country(lines: DataFrame) -> DataFrame:
    """Return monthly revenue per country with prior-month and prior-year revenue and year-over-year growth."""
    require_columns(lines, "country")
    monthly = aggregate_revenue(
        filter_dated_lines(lines).filter(F.col("country").isNotNull()),
        "country",
        invoice_month(),
    )
    country_window = Window.partitionBy("country").orderBy(month_index("invoice_month"))
    lagged = monthly.select(
        "*",
        F.max("total_sales")
        .over(country_window.rangeBetween(-1, -1))
        .alias("previous_month_sales"),
        F.max("total_sales")
        .over(country_window.rangeBetween(-12, -12))
        .alias("previous_year_sales"),
    )
    yoy_change = exact_difference("total_sales", "previous_year_sales")
    return lagged.withColumn(
        "yearly_growth", safe_divide(yoy_change, "previous_year_sales")
    )


def aggregate_by_hour_of_week(lines: DataFrame) -> DataFrame:
    """Return line count, order count and revenue for all 168 hours of the week, filling gaps with 0."""
    require_columns(lines, "invoice_no", "invoice_date", "total_sales")
    hourly_totals = (
        filter_dated_lines(lines)
        .groupBy(weekday_no("invoice_date"), F.hour("invoice_date").alias("hour_no"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("invoice_no").alias("total_orders"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    all_hours = lines.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday_no"),
        (F.col("id") % 24).cast("int").alias("hour_no"),
    )
    return all_hours.join(hourly_totals, ["weekday_no", "hour_no"], "left").fillna(0)


def build_sales_overview(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Combine KPIs, monthly revenue, top countries and top products as sections of one long-format table.

    ``lines`` is scanned once per section, so pass a materialised table.
    """

    def build_entry(
        section: str, caption: Column, *, rank=None, amount=None, day=None
    ) -> Column:
        return F.struct(
            F.lit(section).alias("section"),
            caption.alias("caption"),
            F.lit(rank).cast("int").alias("place"),
            F.lit(amount).cast("double").alias("amount"),
            F.lit(day).cast("date").alias("report_date"),
        )

    def build_section(df: DataFrame, *entries: Column) -> DataFrame:
        return df.select(F.inline(F.array(*entries)))

    sales = F.col("total_sales")
    month = F.col("invoice_month")
    numeric_kpis = ("total_revenue", "unique_customers", "total_orders")
    report = build_section(
        headline_figures(lines),
        *(build_entry("kpi", F.lit(name), amount=F.col(name)) for name in numeric_kpis),
        *(
            build_entry("kpi", F.lit(name), day=F.col(name))
            for name in ("first_date", "last_date")
        ),
    )
    year_month = F.substring_index(month.cast("string"), "-", 2)
    report = report.union(
        build_section(
            monthly_revenue(lines),
            build_entry("month", year_month, amount=sales, day=month),
        )
    )
    for name, key in (("country", "country"), ("product", "description")):
        ranked_entry = build_entry(name, F.col(key), rank=F.col("place"), amount=sales)
        report = report.union(
            build_section(get_top_by_revenue(lines, key, n), ranked_entry)
        )
    return report
