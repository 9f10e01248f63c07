"""End-to-end, resumable analysis pipeline, from workbook ingestion to the final reports."""

import logging
from collections.abc import Callable, Mapping
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import map_concurrently
from tillroll.functions.amounts import as_doubles
from tillroll.operators import pricing, sales
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.learners import LEARNERS, Learner
from tillroll.operators.rfm import compute_rfm
from tillroll.operators.scaling import RfmScaler
from tillroll.operators.series import get_max_date, fill_date_gaps
from tillroll.plans import publishing
from tillroll.schema import MONEY, RFM_MEASURES
from tillroll.settings import CLUSTERS, HORIZON_DAYS, TEST_FRACTION, AnalysisSettings
from tillroll.sources.csv_files import export_csv, read_export
from tillroll.sources.records import RecordLog
from tillroll.sources.tables import OutputFolder
from tillroll.sources.uploads import BadUploadError, read_uploads
from tillroll.sources.workbooks import CELL_COLUMNS, read_workbooks

RAW_PREVIEW_ROWS = 100
PREVIEW_ROWS = 5

EXPORT = "cleaned_csv_export"
# Reports that depend only on the cleaned lines.
LINE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales_kpis": sales.headline_figures,
    "monthly_sales": sales.monthly_revenue,
    "top_countries": lambda lines: sales.get_top_by_revenue(lines, "country"),
    "top_products": lambda lines: sales.get_top_by_revenue(lines, "description"),
    "price_points": pricing.units_by_price,
}
OUTPUTS = (
    EXPORT,
    *LINE_REPORTS,
    "customer_segmentation",
    "classifier_comparison",
    "sales_forecast",
    "clv_summary",
)
AMOUNT_COLUMNS = ("total_sales", "total_revenue", "monetary", "y")

logger = logging.getLogger(__name__)


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = CLUSTERS,
    test_fraction: float = TEST_FRACTION,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Run the full analysis on the uploaded workbooks and return the row count and total amount of each output."""
    settings = AnalysisSettings(clusters, test_fraction, horizon)
    return Analysis(
        read_uploads(spark, data_dir, "workbook_files"),
        OutputFolder(spark, output_dir),
        settings,
    ).run()


class Analysis:
    """A resumable pipeline that analyses a set of workbooks and writes to one output folder.

    Each stage reads the output of upstream stages and checkpoints its input fingerprint and settings. A rerun in the
    same folder executes only the stages that did not complete, or whose input files or settings have changed.
    """

    def __init__(
        self,
        uploads: DataFrame,
        folder: OutputFolder,
        settings: AnalysisSettings,
        learners: Mapping[str, Learner] = LEARNERS,
    ) -> None:
        self.uploads = uploads
        self.folder = folder
        self.settings = settings
        self.learners = learners

    @cached_property
    def files(self) -> dict:
        """The input fingerprint: the workbook count and a digest that changes when any workbook does."""
        digest = F.bit_xor(F.xxhash64("upload_id", "file_name", "file_bytes"))
        return (
            self.uploads.agg(F.count("*").alias("count"), digest.alias("digest"))
            .first()
            .asDict()
        )

    def run(self) -> DataFrame:
        """Bring all outputs up to date and return the row count and total amount of each."""
        self._stage("raw_lines", self._ingest)
        self._stage("cleaned_lines", self._clean)
        branches = [
            self._customer_stages,
            self._forecast_stage,
            self._line_report_stages,
        ]
        map_concurrently(self.folder.spark, lambda branch: branch(), branches)
        return self.folder.write(
            "run_summary", reduce(DataFrame.union, map(self._measure, OUTPUTS))
        )

    def _customer_stages(self) -> None:
        clustering_settings = {"clusters": self.settings.clusters}
        training_settings = {
            "test_fraction": self.settings.test_fraction,
            "learners": repr(self.learners),
        }
        self._stage("customer_rfm", self._score_customers)
        self._stage("customer_segmentation", self._segment, **clustering_settings)
        self._stage(
            "classifier_comparison",
            self._compare,
            **clustering_settings,
            **training_settings,
        )
        self._stage("clv_summary", self._value_customers)

    def _forecast_stage(self) -> None:
        self._stage("sales_forecast", self._forecast, horizon=self.settings.horizon)

    def _line_report_stages(self) -> None:
        lines = self.folder.read("cleaned_lines")
        self._stage(EXPORT, partial(export_csv, lines, self.folder, EXPORT))
        for name, build_report in LINE_REPORTS.items():
            self._stage(
                name, partial(self.folder.write, name, as_doubles(build_report(lines)))
            )

    def _stage(
        self, name: str, run_stage: Callable[[], object], **settings: object
    ) -> None:
        progress_log = RecordLog(
            self.folder.spark, self.folder.path(f"_progress/{name}")
        )
        checkpoint = {"files": self.files, "settings": settings, "finished": True}
        if progress_log.latest() == checkpoint:
            logger.info("%s is up to date", name)
            return
        # Invalidate the checkpoint first, so an interrupted run cannot leave partial output marked as complete.
        progress_log.add({**checkpoint, "finished": False})
        run_stage()
        progress_log.add(checkpoint)

    def _ingest(self) -> None:
        ingest = read_workbooks(self.uploads)
        if (
            publishing.publish_quarantine(ingest.quarantine, self.folder).count()
            == self.files["count"]
        ):
            raise BadUploadError(
                f"no workbook is readable; see {self.folder.path('quarantine')}"
            )
        raw_lines = self.folder.write("raw_lines", ingest.lines)
        self.folder.write(
            "previews/raw_lines",
            raw_lines.orderBy("upload_id", "row_no").limit(RAW_PREVIEW_ROWS),
        )

    def _clean(self) -> None:
        self.folder.write(
            "cleaned_lines",
            clean_lines(self.folder.read("raw_lines").select(*CELL_COLUMNS)),
        )

    def _score_customers(self) -> None:
        rfm = compute_rfm(self.folder.read("cleaned_lines")).select(
            "customer_id", *RFM_MEASURES
        )
        preview = (
            self.folder.write("customer_rfm", rfm)
            .orderBy("customer_id")
            .limit(PREVIEW_ROWS)
        )
        self.folder.write("previews/customer_rfm", as_doubles(preview))

    def _segment(self) -> None:
        publishing.publish_segmentation(
            self.folder.read("customer_rfm"), self.folder, self.settings.clusters
        )

    def _compare(self) -> None:
        scaler = RfmScaler.from_table(self.folder.read("scaler"))
        clustered = scaler.transform(self.folder.read("customer_segmentation"))
        publishing.publish_comparison(
            clustered, scaler, self.folder, self.settings.test_fraction, self.learners
        )

    def _value_customers(self) -> None:
        lifetime_values = self.folder.read("customer_rfm").select(
            "customer_id", F.col("monetary").alias("clv")
        )
        self.folder.write(
            "clv_summary",
            publishing.publish_lifetime_values(lifetime_values, self.folder),
        )

    def _forecast(self) -> None:
        daily_revenue = sales.aggregate_trading_day_revenue(
            self.folder.read("cleaned_lines")
        )
        filled_revenue = fill_date_gaps(
            daily_revenue, get_max_date(daily_revenue)
        ).select("ds", "y")
        self.folder.write(
            "previews/daily_sales",
            as_doubles(filled_revenue.orderBy("ds").limit(PREVIEW_ROWS)),
        )
        publishing.publish_forecast(daily_revenue, self.folder, self.settings.horizon)

    def _measure(self, name: str) -> DataFrame:
        if name == EXPORT:
            output = read_export(
                self.folder, name, self.folder.read("cleaned_lines").schema
            )
        else:
            output = self.folder.read(name)
        amount = next(
            (F.col(column) for column in AMOUNT_COLUMNS if column in output.columns),
            F.lit(None),
        )
        return output.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.sum(amount.cast(MONEY)).cast("double").alias("amount"),
        )
