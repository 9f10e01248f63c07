"""Jobs that ingest uploaded workbooks and CSV files.

Most read an uploads table or, with ``plain_files``, every file under the input folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.amounts import as_doubles
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.sales import build_sales_overview
from tillroll.plans.publishing import publish_ingest, publish_quarantine
from tillroll.sources.csv_files import read_csv_uploads
from tillroll.sources.folders import load_folder
from tillroll.sources.tables import OutputFolder
from tillroll.sources.uploads import read_uploads
from tillroll.sources.workbooks import (
    CELL_COLUMNS,
    get_file_statuses,
    parse_workbooks,
    read_workbooks,
)
from tillroll.workspace import stage


def workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    plain_files: bool = False,
) -> DataFrame:
    """Load uploaded workbooks into one raw table; unreadable files are quarantined, or fail the job in strict mode."""
    ingest = read_workbooks(
        read_uploads(spark, data_dir, "workbook_files", plain_files)
    )
    return publish_ingest(ingest, OutputFolder(spark, output_dir), strict)


def workbook_validation(
    spark: SparkSession, data_dir: str, plain_files: bool = False
) -> DataFrame:
    """Report whether each uploaded workbook is readable and has the required columns."""
    return get_file_statuses(
        parse_workbooks(read_uploads(spark, data_dir, "workbook_files", plain_files))
    )


def workbook_sales_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    plain_files: bool = False,
) -> DataFrame:
    """Build the sales overview from the uploaded workbooks, deduplicating lines across files."""
    folder = OutputFolder(spark, output_dir)
    ingest = read_workbooks(
        read_uploads(spark, data_dir, "workbook_files", plain_files)
    )
    publish_quarantine(ingest.quarantine, folder)
    return folder.write(
        "sales_overview",
        build_sales_overview(stage(clean_lines(ingest.lines.select(*CELL_COLUMNS)))),
    )


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    plain_files: bool = False,
) -> DataFrame:
    """Load uploaded CSV files into one raw table; malformed input is quarantined, or fails the job in strict mode."""
    ingest = read_csv_uploads(read_uploads(spark, data_dir, "csv_files", plain_files))
    return publish_ingest(ingest, OutputFolder(spark, output_dir), strict)


def upload_folder_load(
    spark: SparkSession,
    upload_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Load a folder of workbooks and CSV files into one cleaned table and return a per-file load summary."""
    folder = OutputFolder(spark, output_dir)
    loaded = load_folder(spark, upload_dir, date_formats, keep_extra_columns)
    publish_quarantine(loaded.quarantine, folder)
    return folder.write(
        "file_account",
        as_doubles(loaded.account(folder.write("cleaned_lines", loaded.lines))),
    )
