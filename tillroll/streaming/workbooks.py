"""Ingest workbooks as they are uploaded. Files are deduplicated by content hash, regardless of file name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.incremental import find_new_rows
from tillroll.sources.journal import Journal
from tillroll.sources.tables import OutputFolder
from tillroll.sources.uploads import repartition_uploads
from tillroll.sources.workbooks import read_workbooks
from tillroll.streaming.feeds import JournalWriter

UPLOADS = "uploads"
OPENED_FILES = "opened_files"
RAW_LINES = "raw_lines"
QUARANTINE = "quarantine"


def raw_lines_writer(uploads: DataFrame, folder: OutputFolder) -> JournalWriter:
    """Create a writer that logs every upload, appends the lines of new files, and quarantines unreadable files."""

    def ingest_batch(journal: Journal, batch_df: DataFrame) -> None:
        digest = F.sha2("file_bytes", 256).alias("digest")
        logged_uploads = journal.append(
            UPLOADS, batch_df.select("upload_id", "file_name", digest)
        )
        new_files = logged_uploads.groupBy("digest").agg(
            F.min("upload_id").alias("upload_id")
        )
        if journal.has_steps:
            new_files = find_new_rows(new_files, journal.read(OPENED_FILES), ["digest"])
        new_files = journal.append(OPENED_FILES, new_files)
        result = read_workbooks(
            repartition_uploads(batch_df).join(new_files, "upload_id", "left_semi")
        )
        journal.append(RAW_LINES, result.lines)
        journal.append(QUARANTINE, result.quarantine)

    return JournalWriter(uploads, folder, ingest_batch)


def summarize_loaded_files(journal: Journal) -> DataFrame:
    """Return the minimum upload ID, upload count, readable flag and loaded row count for each distinct file."""
    uploads = journal.read(UPLOADS)
    upload_stats = uploads.groupBy("digest").agg(
        F.min("upload_id").alias("first_id"), F.count("*").alias("uploads")
    )
    row_counts = journal.read(RAW_LINES).groupBy("upload_id").count()
    return (
        journal.read(OPENED_FILES)
        .join(row_counts, "upload_id", "left")
        .join(journal.read(QUARANTINE), "upload_id", "left")
        .join(upload_stats, "digest")
        .select(
            F.col("first_id").alias("upload_id"),
            "uploads",
            F.col("error_text").isNull().alias("readable"),
            F.coalesce("count", F.lit(0)).alias("loaded_rows"),
        )
    )
