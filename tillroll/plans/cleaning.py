"""Jobs that clean invoice lines, audit the cleaning and export the result."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.amounts import as_doubles
from tillroll.operators.cleaning import audit_cleaning, clean_lines
from tillroll.plans import inputs
from tillroll.sources.csv_files import export_csv, read_export
from tillroll.sources.tables import OutputFolder, read_table


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the typed invoice lines and write them with exact decimal amounts for downstream jobs."""
    return _store_cleaned(spark, data_dir, "invoice_lines", output_dir, in_place=True)


def clean_text_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write invoice lines whose columns are all strings; malformed values never fail the job."""
    # Cleaning in place would parse every value several times.
    return _store_cleaned(spark, data_dir, "invoice_text", output_dir, in_place=False)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text lines that cleaning drops or repairs, and sum the anonymous revenue excluded from reports."""
    return as_doubles(audit_cleaning(read_table(spark, data_dir, "invoice_text")))


def cleaned_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned lines as CSV for external tools and return the rows read back from the export."""
    folder = OutputFolder(spark, output_dir)
    lines = inputs.load_cleaned_lines(spark, data_dir, in_place=True)
    export_csv(lines, folder, "cleaned_csv_export")
    return read_export(folder, "cleaned_csv_export", as_doubles(lines).schema)


def _store_cleaned(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str | None,
    in_place: bool,
) -> DataFrame:
    lines = clean_lines(read_table(spark, data_dir, table), in_place)
    source = inputs.get_source_path(spark, data_dir, table)
    return as_doubles(
        OutputFolder(spark, output_dir).write("cleaned_lines", lines, source=source)
    )
