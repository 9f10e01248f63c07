"""Load a folder of workbooks and CSV files into one cleaned table, with a per-file reconciliation report."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import sum_or_zero
from tillroll.operators.cleaning import normalise_lines, fill_defaults_and_add_revenue
from tillroll.operators.ranking import add_row_numbers
from tillroll.sources.csv_files import read_csv_uploads
from tillroll.sources.uploads import read_files_as_uploads
from tillroll.sources.workbooks import read_workbooks
from tillroll.workspace import stage


class FolderLoad(NamedTuple):
    """Result of a folder load: cleaned lines with ``source_file``, quarantined rejects and per-file row counts."""

    lines: DataFrame
    quarantine: DataFrame
    files: DataFrame

    def account(self, stored_lines: DataFrame) -> DataFrame:
        """Report each file's status, revenue and counts of raw, anonymous (no customer), duplicate and kept rows."""
        stored_totals = stored_lines.groupBy(
            F.col("source_file").alias("file_name")
        ).agg(
            F.count("*").alias("kept_rows"),
            sum_or_zero("total_sales").alias("total_sales"),
        )
        duplicate_count = (
            F.col("raw_rows") - F.col("anonymous_rows") - F.col("kept_rows")
        ).alias("repeated_rows")
        file_stats = self.files.join(stored_totals, "file_name", "left").fillna(0)
        return file_stats.select(
            *self.files.columns, duplicate_count, "kept_rows", "total_sales"
        )


def load_folder(
    spark: SparkSession,
    path: str,
    date_formats: Sequence[str] = (),
    keep_extra_columns: bool = False,
) -> FolderLoad:
    """Recursively load a folder, parsing ``.csv`` files as CSV and all other files as workbooks.

    A line duplicated across files is attributed to the first, ordering workbooks before CSV files and then by path.
    ``date_formats`` are fallback Spark datetime patterns for dates that do not match the default formats. With
    ``keep_extra_columns``, additional workbook columns are stored as JSON in ``extra_columns`` and included in the
    deduplication key.
    """
    uploads = read_files_as_uploads(spark, path)
    is_csv = F.lower("file_name").endswith(".csv")
    workbook_ingest = read_workbooks(
        uploads.filter(~is_csv), date_formats, keep_extra_columns
    )
    csv_ingest = read_csv_uploads(uploads.filter(is_csv), date_formats)
    raw_df = workbook_ingest.lines.drop("row_no").unionByName(
        csv_ingest.lines, allowMissingColumns=True
    )
    quarantine = csv_ingest.quarantine.unionByName(
        workbook_ingest.quarantine, allowMissingColumns=True
    )

    file_metadata = uploads.select(
        "upload_id",
        F.when(is_csv, "csv").otherwise("workbook").alias("file_kind"),
        "file_name",
    )
    files = stage(
        add_row_numbers(stage(file_metadata), [F.desc("file_kind"), "file_name"])[0]
    )
    dedup_cols = [name for name in raw_df.columns if name != "upload_id"]
    deduplicated_df = (
        normalise_lines(raw_df.join(files, "upload_id"))
        .groupBy(*dedup_cols)
        .agg(F.min("place").alias("place"))
    )
    lines = fill_defaults_and_add_revenue(deduplicated_df).join(
        files.select("place", F.col("file_name").alias("source_file")), "place"
    )

    row_counts = raw_df.groupBy("upload_id").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_rows"),
    )
    rejected_files = quarantine.filter(F.coalesce("record_no", F.lit(0)) == 0)
    status = (
        F.when(F.col("error_text").isNull(), "loaded")
        .otherwise("rejected")
        .alias("status")
    )
    file_stats = files.join(row_counts, "upload_id", "left").join(
        rejected_files.drop("file_name"), "upload_id", "left"
    )
    return FolderLoad(
        lines.drop("place"),
        quarantine.drop("upload_id"),
        file_stats.select(
            "file_kind", "file_name", status, "raw_rows", "anonymous_rows"
        ),
    )
