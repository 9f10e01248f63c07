"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, assert_same_rows, configured
from tests.shops import (
    create_arrow_table,
    make_edge_case_tables,
    make_feed_batch,
    make_line,
    write_tables,
)
from tests.spreadsheets import HEADER, build_workbook
from tests.stopping import crash_before_log_record
from tillroll.plans import streams, streams_sql
from tillroll.plans.catalogue import JOBS
from tillroll.session import DEFAULTS
from tillroll.sources.journal import Journal
from tillroll.sources.tables import OutputFolder, table_path
from tillroll.streaming.feeds import FEED_SCHEMA, read_parquet_stream
from tillroll.streaming.sales import HEADLINE_FIGURES, create_headline_figures_writer
from tillroll.streaming.workbooks import QUARANTINE


@pytest.fixture(autouse=True)
def recommended_state_store(spark):
    streaming_conf = {
        key: value for key, value in DEFAULTS.items() if "streaming" in key
    }
    with configured(spark, {**streaming_conf, "spark.sql.shuffle.partitions": "2"}):
        yield


def delete_checkpoint_commit(output_dir, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash after the sink has written the batch."""
    for commit_file in (output_dir / "_checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize(
    "name",
    [
        "stream_clean_transactions",
        "stream_sales_kpis",
        "stream_daily_sales",
        "stream_top_products",
        "stream_segment_assignment",
    ],
)
def test_stream_matches_sql_after_out_of_order_arrival_and_batch_replay(
    spark, tmp_path, name
):
    job = getattr(streams, name)
    tables = make_edge_case_tables()
    output_dir = tmp_path / "out"
    feed_rows = tables.pop("invoice_feed")
    random.Random(0).shuffle(feed_rows)
    input_dir = write_tables(tmp_path, **tables, invoice_feed=feed_rows[:100])
    job(spark, input_dir, str(output_dir))
    delete_checkpoint_commit(output_dir, 0)
    write_tables(tmp_path, invoice_feed=feed_rows[80:])
    assert_matches_sql(
        job(spark, input_dir, str(output_dir)),
        getattr(streams_sql, name.upper()),
        input_dir,
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_starts_on_empty_directory_then_processes_first_file(
    spark, tmp_path, name
):
    input_dir = write_tables(
        tmp_path, invoice_lines=[make_line()], segment_labels=[(1, 0)]
    )
    output_dir = str(tmp_path / "out")
    for table in ("invoice_feed", "workbook_files"):
        (tmp_path / f"{table}.parquet").mkdir()
    initial_df = JOBS[name](spark, input_dir, output_dir)
    assert_same_rows(
        initial_df, [(0.0, 0, 0, None, None)] if name == "stream_sales_kpis" else []
    )

    write_tables(
        tmp_path,
        invoice_feed=make_feed_batch(1, [make_line("2")]),
        workbook_files=[(1, "a", build_workbook([HEADER, make_line()]))],
    )
    updated_df = JOBS[name](spark, input_dir, output_dir)
    assert (
        updated_df.dtypes == initial_df.dtypes
        and updated_df.count() == 1
        and None not in updated_df.first()
    )


def test_running_stream_publishes_kpis_as_files_arrive(spark, tmp_path):
    input_dir = write_tables(tmp_path, invoice_feed=[])
    folder = OutputFolder(spark, str(tmp_path / "out"))
    feed_df = read_parquet_stream(
        spark, table_path(input_dir, "invoice_feed"), FEED_SCHEMA, files_per_batch=1
    )
    query = create_headline_figures_writer(feed_df, folder).start()
    try:
        batches = [
            ([make_line()], 1),
            ([make_line(), make_line("C2", quantity=-3)], -2),
            ([make_line()] * 50, -2),
        ]
        for batch_no, (lines, expected_revenue) in enumerate(batches, 1):
            # Write to a hidden file and rename it so the stream never reads a partial file.
            staging_path = tmp_path / "invoice_feed.parquet" / ".arriving"
            pq.write_table(
                create_arrow_table("invoice_feed", make_feed_batch(batch_no, lines)),
                staging_path,
            )
            staging_path.rename(staging_path.with_name(f"{batch_no}.parquet"))
            # The first call may return based on a directory listing that started before the file appeared.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                Journal(folder).read(HEADLINE_FIGURES).first().total_revenue
                == expected_revenue
            )
    finally:
        query.stop()


def test_batch_is_reprocessed_after_crash_before_commit(spark, tmp_path):
    feed_rows = make_edge_case_tables()["invoice_feed"]
    output_dir = str(tmp_path / "out")
    input_dir = write_tables(tmp_path, invoice_feed=feed_rows[100:])
    streams.stream_top_products(spark, input_dir, output_dir)
    write_tables(tmp_path, invoice_feed=feed_rows[:100])
    with crash_before_log_record(lambda record: True), pytest.raises(
        StreamingQueryException
    ):
        streams.stream_top_products(spark, input_dir, output_dir)
    assert_matches_sql(
        streams.stream_top_products(spark, input_dir, output_dir),
        streams_sql.STREAM_TOP_PRODUCTS,
        input_dir,
    )


def test_each_distinct_workbook_is_loaded_once(spark, tmp_path):
    # Synthetic uploads; the third is not a valid workbook.
    workbook_a = build_workbook([HEADER, make_line()])
    workbook_b = build_workbook([HEADER, make_line(), make_line()])
    invalid_file = b"not a workbook"
    input_dir = write_tables(
        tmp_path,
        workbook_files=[
            (5, "a", workbook_a),
            (6, "b", workbook_a),
            (7, "c", invalid_file),
        ],
    )
    output_dir = tmp_path / "out"
    streams.stream_workbook_ingest(spark, input_dir, str(output_dir))
    delete_checkpoint_commit(output_dir, 0)
    write_tables(
        tmp_path,
        workbook_files=[
            (1, "d", workbook_a),
            (2, "a", workbook_b),
            (9, "e", invalid_file),
        ],
    )
    result_df = streams.stream_workbook_ingest(spark, input_dir, str(output_dir))
    assert_same_rows(result_df, [(1, 3, True, 1), (2, 1, True, 2), (7, 2, False, 0)])
    assert_same_rows(
        Journal(OutputFolder(spark, str(output_dir)))
        .read(QUARANTINE)
        .select("file_name"),
        [("c",)],
    )
