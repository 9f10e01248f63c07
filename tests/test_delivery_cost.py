"""Test on synthetic data that an incremental batch is shuffled once and unaffected rows are not reprocessed."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, assert_same_rows, configured
from tests.test_growth import SMALL_TASKS_CONF, raw_lines
from tests.watching import watched
from tillroll.operators import incremental
from tillroll.sources.journal import Journal
from tillroll.sources.tables import OutputFolder
from tillroll.streaming import segments
from tillroll.workspace import get_shared_folder


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(OutputFolder(spark, str(tmp_path)))


def with_batch_no(lines_df):
    return lines_df.withColumn("batch_no", F.lit(1))


def test_batch_is_shuffled_once_and_unaffected_invoices_are_not_shuffled(
    spark, journal
):
    # Of the 500 lines in the batch, 100 are already stored. The rest add four invoices per customer.
    incremental.load_history(
        journal, raw_lines(spark, 5000), [incremental.update_customer_totals]
    )
    feed_df = with_batch_no(raw_lines(spark, 5400).filter("int(invoice_no) >= 980"))
    with configured(spark, LARGE_DATA_CONF), watched(spark) as metrics:
        incremental.ingest_lines(journal, feed_df, [incremental.update_customer_totals])
    totals_df = incremental.read_current_rfm(journal).select(
        "frequency", F.col("monetary").cast("int")
    )
    assert_same_rows(totals_df, [(54, 810)] * 20)
    assert [row_count for row_count in metrics.shuffled if row_count > 300] == [600]


def test_visit_exceeding_task_limit_appends_only_new_lines(spark, journal):
    visit_columns = {
        "customer_id": F.lit(7),
        "invoice_date": F.lit(None),
        "unit_price": F.lit(float("nan")),
    }
    history_df, feed_df = (
        raw_lines(spark, num_rows).withColumns(visit_columns) for num_rows in (300, 450)
    )
    with configured(spark, SMALL_TASKS_CONF):
        incremental.load_history(journal, history_df)
        incremental.ingest_lines(journal, with_batch_no(feed_df.union(feed_df)))
    assert_same_rows(
        incremental.read_stored_lines(journal).groupBy("first_batch").count(),
        [(None, 300), (1, 150)],
    )


def test_high_cardinality_text_is_stored_compressed(spark, journal, tmp_path):
    journal.append(
        "texts",
        spark.range(20_000, numPartitions=1).selectExpr(
            "sha2(string(id), 256) AS description"
        ),
    )
    column_metadata = (
        pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0).column(0)
    )
    assert (
        column_metadata.total_compressed_size
        < 0.6 * column_metadata.total_uncompressed_size
    )


def test_micro_batch_is_shuffled_once(spark, journal):
    segments.prepare_history(
        raw_lines(spark, 100),
        spark.sql("SELECT 1L customer_id, 3 segment_no"),
        journal.folder,
    )
    journal = Journal(journal.folder)
    batch_df = with_batch_no(raw_lines(spark, 2000))
    with configured(spark, LARGE_DATA_CONF), watched(spark) as metrics:
        segments.customer_totals_writer(batch_df, journal.folder).apply(
            journal, batch_df
        )
    segments_df = segments.get_customer_segments(journal).select(
        "frequency", F.col("monetary").cast("int"), "segment_no"
    )
    assert_same_rows(segments_df, [(20, 300, 3)] * 20)
    assert [row_count for row_count in metrics.shuffled if row_count > 1000] == [2100]


def test_daily_sales_restatement_shuffles_lines_once(spark, journal):
    # Each day has 120 lines. The history ends halfway through day 2, and the batch runs to the end of day 3.
    incremental.load_history(
        journal, raw_lines(spark, 180), [incremental.update_daily_sales]
    )
    with configured(spark, LARGE_DATA_CONF), watched(spark) as metrics:
        incremental.ingest_lines(
            journal,
            with_batch_no(raw_lines(spark, 360)),
            [incremental.update_daily_sales],
        )
    restated_df = incremental.get_restated_days(journal).selectExpr(
        "day(ds)", "int(old_y)", "int(new_y)", "added_lines"
    )
    assert_same_rows(restated_df, [(2, 180, 360, 60), (3, None, 360, 120)])
    assert [row_count for row_count in metrics.shuffled if row_count > 150] == [540]


def test_history_is_preaggregated_by_invoice_for_customer_totals(spark, journal):
    # Each of the 1000 customers has one invoice, so map-side aggregation by customer does not shrink the shuffle.
    history_df = raw_lines(spark, 5000).withColumn(
        "customer_id", F.col("invoice_no").cast("long")
    )
    with configured(spark, LARGE_DATA_CONF), watched(spark) as metrics:
        incremental.load_history(
            journal, history_df, [incremental.update_customer_totals]
        )
    totals_df = incremental.read_current_rfm(journal).select(
        "frequency", F.col("monetary").cast("int")
    )
    assert_same_rows(totals_df, [(1, 15)] * 1000)
    assert [row_count for row_count in metrics.shuffled if row_count > 1000] == [5000]


def test_large_catalog_descriptions_are_dictionary_encoded(spark, journal, tmp_path):
    # 30,000 64-character descriptions, each used about ten times. Plain-encoded, they compress to 30 bytes per row.
    description_expr = "sha2(string(pmod(xxhash64(id), 30000)), 256) AS description"
    sales_df = spark.range(300_000, numPartitions=1).selectExpr(description_expr)
    assert sales_df.exceptAll(journal.append("texts", sales_df)).isEmpty()
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 8 * 300_000
    )


def test_staged_size_of_redelivered_lines_is_bounded_by_stored_size(
    spark, journal, tmp_path
):
    def get_parquet_size(directory: Path) -> int:
        return sum(path.stat().st_size for path in directory.rglob("*.parquet"))

    lines_df = raw_lines(spark, 20_000).withColumn(
        "description", F.sha2(F.concat("invoice_no", "stock_code"), 256)
    )
    incremental.load_history(journal, lines_df, [incremental.update_daily_sales])
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    size_before = get_parquet_size(shared_dir)
    incremental.ingest_lines(
        journal, with_batch_no(lines_df), [incremental.update_daily_sales]
    )
    assert incremental.get_restated_days(journal).isEmpty()
    assert get_parquet_size(shared_dir) - size_before < 1.1 * get_parquet_size(
        tmp_path / incremental.LINES
    )
