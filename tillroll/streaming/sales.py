"""Incrementally update cleaned lines and sales metrics from a stream of raw invoice lines.

Duplicates can arrive months later and must still be dropped, so there is no watermark and the state store holds every
distinct line; use RocksDB on a cluster. Each micro-batch merges its new lines into the stored aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.dates import invoice_day, invoice_month
from tillroll.operators.cleaning import (
    normalise_lines,
    filter_dated_lines,
    fill_defaults_and_add_revenue,
)
from tillroll.operators.sales import get_top_products_per_group, aggregate_revenue
from tillroll.schema import LINE_COLUMNS
from tillroll.settings import TOP_N
from tillroll.sources.journal import Journal
from tillroll.sources.tables import OutputFolder
from tillroll.streaming.feeds import JournalWriter, deduplicate_stream
from tillroll.workspace import checkpoint

CLEANED_LINES = "cleaned_lines"
HEADLINE_FIGURES = "headline_figures"
DAILY_SALES = "daily_sales"
PRODUCT_MONTHS = "product_months"
BEST_SELLERS = "best_sellers"


def create_cleaned_lines_writer(
    stream: DataFrame, folder: OutputFolder
) -> JournalWriter:
    """Create a writer that appends each distinct cleaned line to a table exactly once."""
    return JournalWriter(
        _deduplicate_lines(stream),
        folder,
        lambda journal, df: journal.append(CLEANED_LINES, df),
    )


def create_headline_figures_writer(
    stream: DataFrame, folder: OutputFolder
) -> JournalWriter:
    """Create a writer that updates revenue, customer count, order count and date range after every micro-batch.

    Customers and invoices are deduplicated alongside the lines, which keeps the distinct counts exact.
    """
    lines = normalise_lines(stream.select(*LINE_COLUMNS))
    customers = lines.select("customer_id", F.lit(1).alias("unique_customers"))
    orders = fill_defaults_and_add_revenue(lines).select(
        "invoice_no", F.lit(1).alias("total_orders")
    )
    combined_df = lines.unionByName(customers, allowMissingColumns=True).unionByName(
        orders, allowMissingColumns=True
    )

    def update_kpis(journal: Journal, batch_df: DataFrame) -> None:
        partial_kpis = fill_defaults_and_add_revenue(batch_df).select(
            F.col("total_sales").alias("total_revenue"),
            "unique_customers",
            "total_orders",
            invoice_day().alias("first_date"),
            invoice_day().alias("last_date"),
        )
        if journal.has_steps:
            partial_kpis = partial_kpis.unionByName(journal.read(HEADLINE_FIGURES))
        sums = (
            sum_or_zero(name).alias(name)
            for name in ("total_revenue", "unique_customers", "total_orders")
        )
        kpis = partial_kpis.agg(
            *sums,
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date")
        )
        journal.replace(HEADLINE_FIGURES, kpis)

    return JournalWriter(deduplicate_stream(combined_df), folder, update_kpis)


def create_daily_sales_writer(stream: DataFrame, folder: OutputFolder) -> JournalWriter:
    """Create a writer that upserts the line count and revenue of each invoice day affected by a micro-batch."""

    def upsert_daily_sales(journal: Journal, batch_df: DataFrame) -> None:
        deltas = batch_df.groupBy(invoice_day()).agg(
            F.count("*").alias("line_count"), F.sum("total_sales").alias("y")
        )
        _upsert_totals(journal, DAILY_SALES, checkpoint(deltas), ["ds"])

    return JournalWriter(
        filter_dated_lines(_deduplicate_lines(stream)), folder, upsert_daily_sales
    )


def best_sellers_writer(
    stream: DataFrame, folder: OutputFolder, n: int = TOP_N
) -> JournalWriter:
    """Create a writer for the top ``n`` products per month, re-ranking only the months affected by a micro-batch.

    Totals are stored for all products, because a return can move another product back into the top ``n``.
    """

    def update_ranking(journal: Journal, batch_df: DataFrame) -> None:
        deltas = checkpoint(aggregate_revenue(batch_df, invoice_month(), "description"))
        _upsert_totals(
            journal, PRODUCT_MONTHS, deltas, ["invoice_month", "description"]
        )
        months = [
            row.invoice_month
            for row in deltas.select("invoice_month").distinct().collect()
        ]
        is_affected = F.col("invoice_month").isin(months)
        ranking = get_top_products_per_group(
            journal.read(PRODUCT_MONTHS).filter(is_affected), "invoice_month", n
        )
        if journal.has_steps:
            ranking = ranking.unionByName(
                journal.read(BEST_SELLERS).filter(~is_affected)
            )
        journal.replace(BEST_SELLERS, ranking)

    return JournalWriter(
        filter_dated_lines(_deduplicate_lines(stream)), folder, update_ranking
    )


def _deduplicate_lines(stream: DataFrame) -> DataFrame:
    return fill_defaults_and_add_revenue(
        deduplicate_stream(normalise_lines(stream.select(*LINE_COLUMNS)))
    )


def _upsert_totals(
    journal: Journal, table: str, deltas: DataFrame, keys: list[str]
) -> None:
    totals = deltas
    if journal.has_steps:
        sums = (F.sum(name).alias(name) for name in deltas.columns if name not in keys)
        totals = (
            journal.read(table)
            .join(deltas, keys, "left_semi")
            .unionByName(deltas)
            .groupBy(*keys)
            .agg(*sums)
        )
    journal.upsert(table, totals, keys)
