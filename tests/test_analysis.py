"""End-to-end tests of the full analysis on synthetic workbooks, including restarts and error handling."""

import math

import pyarrow.parquet as pq
import pytest

from tests.comparing import get_current_version_path
from tests.quick_learners import FAST_LEARNERS, FailingLearner
from tests.shops import make_edge_case_tables, write_tables
from tests.spreadsheets import HEADER, build_workbook
from tests.stopping import SimulatedCrash, crash_before_log_record
from tillroll.plans.analysis import Analysis, full_analysis_run
from tillroll.settings import AnalysisSettings
from tillroll.sources.tables import OutputFolder
from tillroll.sources.uploads import BadUploadError, read_files_as_uploads

LEARNERS = {
    "forest": FAST_LEARNERS["random_forest"],
    "boosted": FAST_LEARNERS["gradient_boosting"],
    "broken": FailingLearner(),
}


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the analysis, crash it during clustering, then restart it with a different forecast horizon."""
    base_dir = tmp_path_factory.mktemp("analysis")
    # A worksheet cannot store empty strings or non-finite numbers.
    lines = [
        row
        for row in make_edge_case_tables()["invoice_lines"]
        if "" not in row and math.isfinite(row[5] or 0)
    ]
    (base_dir / "in").mkdir()
    files = {
        "a": build_workbook([HEADER, *lines[:300]]),
        "b": build_workbook([HEADER, *lines[250:]]),
        "c": b"not a workbook",
    }
    for name, content in files.items():
        (base_dir / "in" / f"{name}.xlsx").write_bytes(content)

    def run_analysis(horizon: int):
        uploads = read_files_as_uploads(spark, str(base_dir / "in"))
        folder = OutputFolder(spark, str(base_dir / "out"))
        return (
            Analysis(uploads, folder, AnalysisSettings(horizon=horizon), LEARNERS)
            .run()
            .collect()
        )

    crash_after_clustering = crash_before_log_record(
        lambda record: record.get("finished") and "clusters" in record["settings"]
    )
    with crash_after_clustering, pytest.raises(SimulatedCrash):
        run_analysis(horizon=5)
    first_run_files = set((base_dir / "out").rglob("*.parquet"))
    summary = {
        row.output_name: (row.row_count, row.amount) for row in run_analysis(horizon=30)
    }
    return (
        summary,
        base_dir / "out",
        write_tables(base_dir, invoice_lines=lines),
        first_run_files,
    )


def test_reports_quarantined_files_and_failed_models_by_name(finished):
    _, output_dir, _, _ = finished
    assert [
        name[-6:]
        for name in pq.read_table(output_dir / "quarantine")["file_name"].to_pylist()
    ] == ["c.xlsx"]
    assert pq.read_table(output_dir / "failed_models")["model_name"].to_pylist() == [
        "broken"
    ]
    assert pq.read_table(output_dir / "previews" / "raw_lines").num_rows == 100


def test_restart_recomputes_only_incomplete_or_stale_outputs(finished):
    *_, first_run_files = finished
    versions = {path.parent for path in first_run_files}
    recomputed_outputs = {
        version.parent.name
        for version in versions
        if version != get_current_version_path(version.parent)
    }
    clustering_outputs = {
        "customer_segmentation",
        "cluster_profiles",
        "scaler",
        "centres",
    }
    assert recomputed_outputs == clustering_outputs | {
        "sales_forecast",
        "forecast_report",
        "forecast_components",
        "daily_sales",
    }


def test_components_sum_to_saved_forecast(finished):
    forecast, components = (
        pq.read_table(get_current_version_path(finished[1] / name))
        .to_pandas()
        .set_index("ds")
        .sort_index()
        for name in ("sales_forecast", "forecast_components")
    )
    assert list(
        components.trend + components.weekly + components.yearly
    ) == pytest.approx(list(forecast.yhat))


@pytest.mark.parametrize(
    "setting",
    [{"clusters": 1}, {"clusters": 2.5}, {"test_fraction": 1.0}, {"horizon": 0}],
)
def test_invalid_settings_fail_fast(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        full_analysis_run(None, "nowhere", **setting)


def test_raises_if_no_workbook_is_readable(spark, tmp_path):
    with pytest.raises(BadUploadError, match="no workbook is readable"):
        full_analysis_run(
            spark, write_tables(tmp_path, workbook_files=[(1, "bad.xlsx", b"")])
        )
