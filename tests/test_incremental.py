"""Test incremental table updates across crashes, restarts and redelivered batches."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, configured
from tests.shops import make_feed_batch, create_df, make_line, write_tables
from tests.stopping import SimulatedCrash, crash_before_log_record
from tillroll.operators.incremental import (
    DELIVERIES,
    apply_deliveries,
    update_customer_totals,
)
from tillroll.plans import updates, updates_sql
from tillroll.sources.journal import KEY_BUCKETS_SETTING, Journal
from tillroll.sources.tables import OutputFolder, create_small_dataframe

HISTORY = [
    make_line("1", quantity=5),
    make_line("2", quantity=None, at="2024-01-03"),
    make_line("C3", quantity=-4, customer=2, at=None),
]
FEED = [
    *make_feed_batch(
        1,
        [
            HISTORY[0],
            make_line("2", quantity=0, at="2024-01-03"),
            make_line("4", quantity=9, customer=2, at="2024-01-06"),
        ],
    ),
    *make_feed_batch(
        2,
        [
            HISTORY[2],
            make_line("4", "Lamp", customer=2, at="2024-01-06"),
            make_line("C5", quantity=-5, at=None),
        ],
    ),
    *make_feed_batch(
        3,
        [
            make_line("4", "Lamp", customer=2, at="2024-01-06"),
            make_line("6", customer=3, at="2023-12-30"),
        ],
    ),
]


@pytest.mark.parametrize(
    "name", ["cleaned_table_merge", "rfm_upsert", "daily_sales_restatement"]
)
def test_job_resumes_after_mid_step_crash_and_rerun_is_idempotent(
    spark, tmp_path, name
):
    job = getattr(updates, name)
    sql = getattr(updates_sql, name.upper())
    data_dir = write_tables(tmp_path, invoice_lines=HISTORY, invoice_feed=FEED)
    output_dir = tmp_path / "out"
    with crash_before_log_record(lambda record: record["step"] == 2), pytest.raises(
        SimulatedCrash
    ):
        job(spark, data_dir, str(output_dir), per_step=1)
    assert_same_rows(
        Journal(OutputFolder(spark, str(output_dir)))
        .read(DELIVERIES)
        .select("batch_no", "rows"),
        [(1, 3)],
    )

    assert_matches_sql(job(spark, data_dir, str(output_dir)), sql, data_dir)
    files_before = set(output_dir.rglob("*"))
    assert_matches_sql(job(spark, data_dir, str(output_dir)), sql, data_dir)
    assert set(output_dir.rglob("*")) == files_before


def test_only_changed_days_are_written(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoice_lines=HISTORY, invoice_feed=FEED[:3])
    updates.daily_sales_restatement(spark, data_dir, f"{data_dir}/out")
    written_dates = pq.read_table(f"{data_dir}/out/daily_sales/step=1")[
        "ds"
    ].to_pylist()
    assert sorted(written_dates) == [date(2024, 1, day) for day in (3, 4, 5, 6)]


@pytest.mark.parametrize(
    "name", ["cleaned_table_merge", "rfm_upsert", "daily_sales_restatement"]
)
def test_rerun_with_late_arriving_file_matches_full_recompute(spark, tmp_path, name):
    job = getattr(updates, name)
    data_dir = write_tables(tmp_path, invoice_lines=HISTORY, invoice_feed=FEED)
    job(spark, data_dir, f"{data_dir}/out")
    # One line is new, and the other was first seen in a later batch.
    write_tables(
        tmp_path,
        invoice_feed=make_feed_batch(
            1, [make_line("7", customer=4, at="2024-01-09"), FEED[-1][2:]]
        ),
    )
    assert_matches_sql(
        job(spark, data_dir, f"{data_dir}/out"),
        getattr(updates_sql, name.upper()),
        data_dir,
    )


def test_single_customer_batch_reads_and_writes_only_its_bucket(spark, tmp_path):
    history = [make_line(str(i), customer=i) for i in range(300)]
    output_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path,
        invoice_lines=history,
        invoice_feed=make_feed_batch(1, [make_line("7", "Lamp", customer=7)]),
    )
    updates.rfm_upsert(spark, data_dir, str(output_dir))
    written_tables = {
        step_dir.parent.name: pq.read_table(step_dir)
        for step_dir in output_dir.glob("*/step=1")
    }
    assert (
        written_tables["customer_totals"]["customer_id"].to_pylist() == ["7"]
        and max(map(len, written_tables.values())) == 1
    )

    # Corrupt all other buckets so that reading any of them fails.
    for path in output_dir.glob("customer_*/step=0/*/part=*/*.parquet"):
        if "7" not in pq.ParquetFile(path).read()["customer_id"].to_pylist():
            path.write_bytes(b"damaged")
    journal = Journal(OutputFolder(spark, str(output_dir)))
    feed_df = create_df(
        spark, "invoice_feed", make_feed_batch(2, [make_line("7", "Tray", customer=7)])
    )
    apply_deliveries(journal, feed_df, [update_customer_totals])
    assert pq.read_table(output_dir / "customer_totals" / "step=2")[
        "monetary"
    ].to_pylist() == [3]


def test_stored_tables_keep_their_initial_bucket_count(spark, tmp_path):
    history = [make_line(str(i), customer=i) for i in range(40)]
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path, invoice_lines=history, invoice_feed=[])
    with configured(spark, {KEY_BUCKETS_SETTING: "3"}):
        updates.rfm_upsert(spark, data_dir, str(output_dir))
    write_tables(
        tmp_path,
        invoice_feed=make_feed_batch(
            1, [make_line(str(i), "Lamp", customer=i) for i in range(40)]
        ),
    )
    assert_matches_sql(
        updates.rfm_upsert(spark, data_dir, str(output_dir)),
        updates_sql.RFM_UPSERT,
        data_dir,
    )
    assert {
        bucket_dir.name for bucket_dir in output_dir.glob("customer_*/*/*/part=*")
    } == {"part=0", "part=1", "part=2"}


def test_tables_are_complete_and_compacted_after_50_commits(spark, tmp_path):
    journal = Journal(OutputFolder(spark, str(tmp_path)))
    logged_rows = []
    for step in range(50):
        logged_rows.append((step * step % 17, step if step % 9 else None))
        changes_df = create_small_dataframe(
            spark, logged_rows[-1:], "key int, value int"
        )
        journal.append("log", changes_df)
        journal.upsert("latest", changes_df, ["key"])
        journal.commit(batch_id=step)
    reopened_journal = Journal(journal.folder)
    assert reopened_journal.batch_id == 49
    assert_same_rows(reopened_journal.read("log"), logged_rows)
    assert_same_rows(reopened_journal.read("latest"), list(dict(logged_rows).items()))
    assert_same_rows(reopened_journal.read_opening("latest"), logged_rows[:1])
    assert (
        len(
            {
                path.rpartition("/")[0]
                for path in reopened_journal.read("log").inputFiles()
            }
        )
        == 5
    )
