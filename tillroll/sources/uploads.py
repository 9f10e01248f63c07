"""Read uploaded files into DataFrames with one row per file: ``upload_id``, ``file_name`` and the content."""

from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import FileSystem
from tillroll.sources.tables import read_table, create_small_dataframe
from tillroll.workspace import generate_unique_path


class BadUploadError(ValueError):
    """Raised when an invalid upload must fail the job."""


class IngestResult(NamedTuple):
    """Raw invoice lines, and quarantined records with their ``file_name`` and ``error_text``."""

    lines: DataFrame
    quarantine: DataFrame

    def halt_on_rejects(self) -> None:
        """Raise ``BadUploadError`` for the first file with quarantined records, if any."""
        first_error = (
            self.quarantine.select("file_name", "error_text")
            .orderBy("file_name", "error_text")
            .first()
        )
        if first_error is not None:
            raise BadUploadError(
                f"cannot load {first_error.file_name}: {first_error.error_text}"
            )


def read_uploads(
    spark: SparkSession, data_dir: str, name: str, plain_files: bool = False
) -> DataFrame:
    """Read uploads from the named input table or, with ``plain_files``, directly from the files in ``data_dir``."""
    return (
        read_files_as_uploads(spark, data_dir)
        if plain_files
        else repartition_uploads(read_table(spark, data_dir, name))
    )


def read_files_as_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder recursively, with the content as ``file_bytes`` and, for text, as ``file_text``.

    Spark's reader skips empty files and hidden files (names starting with a dot or an underscore). Empty files are
    added from a directory listing, and hidden files are read from copies in the shared folder.
    """
    fs = FileSystem(spark, path)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(path)
    input_paths = {unquote(urlsplit(uri).path) for uri in files_df.inputFiles()}
    skipped = [
        (name, size)
        for name, size in fs.walk(path)
        if not size or _get_uri_path(name) not in input_paths
    ]

    empty_files = create_small_dataframe(
        spark,
        [(name, b"") for name, size in skipped if not size],
        "path string, content binary",
    )
    contents = (
        files_df.filter(F.col("length") > 0)
        .select("path", "content")
        .union(empty_files)
    )
    if hidden_files := list(enumerate(name for name, size in skipped if size)):
        staging_dir = generate_unique_path(spark)
        for index, name in hidden_files:
            fs.copy(name, f"{staging_dir}/{index}")
        staged = reader.load(staging_dir).select(
            F.substring_index("path", "/", -1).cast("long").alias("number"), "content"
        )
        renamed = staged.join(
            create_small_dataframe(spark, hidden_files, "number long, path string"),
            "number",
        )
        contents = contents.union(renamed.select("path", "content"))

    uploads = contents.select(
        F.xxhash64("path").alias("upload_id"),
        F.col("path").alias("file_name"),
        F.col("content").alias("file_bytes"),
        F.col("content").cast("string").alias("file_text"),
    )
    return repartition_uploads(uploads)


def repartition_uploads(uploads: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores; parsing a file costs far more than shuffling it."""
    num_cores = uploads.sparkSession.sparkContext.defaultParallelism
    return (
        uploads.repartition(num_cores, "upload_id")
        if uploads.rdd.getNumPartitions() < num_cores
        else uploads
    )


def _get_uri_path(qualified_path: str) -> str:
    return unquote(urlsplit(quote(qualified_path, safe="/:@")).path)
