"""Streaming jobs that process all available input and return the resulting output table.

Rerun a job with the same ``output_dir`` to resume after an interruption or to process new files. If no files have
arrived yet, each job returns the result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.amounts import as_doubles
from tillroll.plans import inputs
from tillroll.sources.tables import OutputFolder, read_table, table_path
from tillroll.streaming import sales, segments, workbooks
from tillroll.streaming.feeds import FEED_SCHEMA, UPLOADS_SCHEMA, read_parquet_stream


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming feed lines and append them to a table."""
    journal = sales.create_cleaned_lines_writer(
        _read_feed_stream(spark, data_dir), OutputFolder(spark, output_dir)
    ).catch_up()
    return as_doubles(journal.read(sales.CLEANED_LINES))


def stream_sales_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the sales KPIs from the feed."""
    journal = sales.create_headline_figures_writer(
        _read_feed_stream(spark, data_dir), OutputFolder(spark, output_dir)
    ).catch_up()
    return as_doubles(journal.read(sales.HEADLINE_FIGURES))


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feed's revenue per invoice date, with no cutoff for late-arriving lines."""
    journal = sales.create_daily_sales_writer(
        _read_feed_stream(spark, data_dir), OutputFolder(spark, output_dir)
    ).catch_up()
    return as_doubles(journal.read(sales.DAILY_SALES))


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each month's top ten products by net revenue as sales and returns arrive."""
    journal = sales.best_sellers_writer(
        _read_feed_stream(spark, data_dir), OutputFolder(spark, output_dir)
    ).catch_up()
    return as_doubles(journal.read(sales.BEST_SELLERS))


def stream_segment_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update RFM and segments for the feed's customers, using a fixed scaler and centres fitted on historical data."""
    folder = OutputFolder(spark, output_dir)
    segments.prepare_history(
        read_table(spark, data_dir, "invoice_lines"),
        inputs.load_segment_labels(spark, data_dir),
        folder,
    )
    journal = segments.customer_totals_writer(
        _read_feed_stream(spark, data_dir), folder
    ).catch_up()
    return as_doubles(segments.get_customer_segments(journal))


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest workbooks as they are uploaded, skipping duplicates, and return a summary per distinct file."""
    uploads = read_parquet_stream(
        spark, table_path(data_dir, "workbook_files"), UPLOADS_SCHEMA
    )
    return workbooks.summarize_loaded_files(
        workbooks.raw_lines_writer(uploads, OutputFolder(spark, output_dir)).catch_up()
    )


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, "invoice_feed"), FEED_SCHEMA)
