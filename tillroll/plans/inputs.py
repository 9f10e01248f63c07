"""Loaders for the inputs shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.rfm import compute_rfm
from tillroll.sources.files import FileSystem
from tillroll.sources.tables import OutputFolder, read_table, table_path
from tillroll.workspace import stage

CLEANED_LINES_SETTING = "spark.tillroll.cleanedLines"


def load_cleaned_lines(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Load the cleaned ``invoice_lines``. ``in_place`` is passed to ``clean_lines``.

    Deduplication requires a full shuffle, which dominates the cost of a report. To shuffle only once, run
    ``clean_transactions`` and set ``spark.tillroll.cleanedLines`` to its output folder. Raises ``ValueError`` if the
    stored lines were not cleaned from the ``invoice_lines`` table in ``data_dir``.
    """
    cleaned_dir = spark.conf.get(CLEANED_LINES_SETTING, None)
    if not cleaned_dir:
        return clean_lines(read_table(spark, data_dir, "invoice_lines"), in_place)
    folder = OutputFolder(spark, cleaned_dir)
    expected = get_source_path(spark, data_dir, "invoice_lines")
    if (source := folder.record("cleaned_lines").get("source")) != expected:
        raise ValueError(
            f"{CLEANED_LINES_SETTING} names lines that were cleaned from {source}, not from {expected}"
        )
    return folder.read("cleaned_lines")


def get_source_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the fully qualified path of an input table, used to record the lineage of stored lines."""
    path = table_path(data_dir, table_name)
    return FileSystem(spark, path).qualified(path)


def load_materialised_lines(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> DataFrame:
    """Load the cleaned lines for repeated reads, materialising them unless they are already stored."""
    lines = load_cleaned_lines(spark, data_dir).drop(*without)
    return lines if spark.conf.get(CLEANED_LINES_SETTING, None) else stage(lines)


def load_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RFM table from the cleaned lines."""
    return compute_rfm(load_cleaned_lines(spark, data_dir))


def load_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segment labels assigned to customers."""
    return read_table(spark, data_dir, "segment_labels")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product catalog: category and list price by stock code."""
    return read_table(spark, data_dir, "product_catalog")
