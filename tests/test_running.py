"""Tests for the CLI and for how jobs persist outputs and intermediate results."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException

from tests.comparing import get_current_version_path
from tests.shops import make_line, write_tables
from tests.stopping import SimulatedCrash, crash_before_log_record
from tillroll.cli import build_parser, main
from tillroll.plans.catalogue import JOBS
from tillroll.sources.records import RecordLog
from tillroll.sources.tables import OutputFolder
from tillroll.workspace import CHECKPOINT_DIR_KEY, get_shared_folder, stage


def test_every_job_has_a_subcommand():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_cli_forwards_options_and_writes_result(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path,
        invoice_lines=[
            make_line(country="Spain", quantity=2),
            make_line(country="Italy"),
        ],
    )
    assert (
        main(["top_countries", input_dir, "--n", "1", "--result-dir", input_dir]) == 0
    )
    assert "Spain" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "top_countries_result")["country"].to_pylist() == [
        "Spain"
    ]


def test_cli_reports_invalid_setting(spark, capsys):
    assert main(["analyse", "in", "out", "--test-fraction", "0"]) == 2
    assert "test_fraction" in capsys.readouterr().err


def test_output_overwrite_is_atomic_and_retains_previous_version(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.write("table", spark.range(1))
    first_version_path = folder.location("table")
    with pytest.raises(ArithmeticException):
        folder.write("table", spark.range(3).selectExpr("1 / id AS id"))
    assert folder.read("table").count() == 1
    assert folder.write("table", spark.range(2)).count() == 2
    assert (
        pq.read_table(first_version_path).num_rows == 1
        and pq.read_table(get_current_version_path(tmp_path / "table")).num_rows == 2
    )


def test_crash_before_commit_keeps_previous_version_current(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.write("table", spark.range(1))
    with crash_before_log_record(lambda record: True), pytest.raises(SimulatedCrash):
        folder.write("table", spark.range(2))
    assert folder.read("table").count() == 1
    with pytest.raises(ValueError, match="no output named other"):
        folder.read("other")


def test_record_log_returns_latest_record_and_rejects_stale_writer(spark, tmp_path):
    stale_log = RecordLog(spark, str(tmp_path))
    for number in range(9):
        RecordLog(spark, str(tmp_path)).add({"number": number})
        assert RecordLog(spark, str(tmp_path)).latest() == {"number": number}
    with pytest.raises(OSError, match="could not move"):
        stale_log.add({})


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert shared_dir in OutputFolder(spark).root and all(
        shared_dir in path for path in stage(spark.range(3)).inputFiles()
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = mock.Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(cluster_session)
