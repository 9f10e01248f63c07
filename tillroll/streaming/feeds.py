"""Shared streaming utilities: Parquet sources, deduplication and idempotent micro-batch writes."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.sources.journal import Journal
from tillroll.sources.tables import OutputFolder

FEED_SCHEMA = (
    "batch_no int, received_at timestamp_ntz, invoice_no string, stock_code string, description string, "
    "quantity bigint, invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"
)
UPLOADS_SCHEMA = "upload_id bigint, file_name string, file_bytes binary"
FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet file or folder as a stream, with at most ``files_per_batch`` files per micro-batch."""
    # By default Spark ignores files a week older than the newest; raise maxFileAge so late files are never dropped.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # Spark can only stream a single file through a glob, so wrap the last character in a character class.
    return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", path))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Nulls compare as equal.

    A streaming ``distinct`` would shuffle every duplicate of a row to one task, whereas partial aggregation combines
    them before the shuffle. A row is new if all its occurrences so far have the same micro-batch timestamp.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    flagged_df = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


@dataclass(frozen=True)
class JournalWriter:
    """Commits each micro-batch as one journal step, skipping committed batches that are replayed after a restart.

    The checkpoint is stored alongside the tables, so restarting with the same folder resumes the query.
    """

    stream: DataFrame
    folder: OutputFolder
    apply: Callable[[Journal, DataFrame], object]

    def start(self) -> StreamingQuery:
        """Start a query that processes new data until it is stopped."""
        return self._writer().start()

    def catch_up(self) -> Journal:
        """Process all available data and return the journal. Its tables are created even if there is no input."""
        query = self._writer().trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        journal = Journal(self.folder)
        if journal.batch_id < 0:
            self.apply(
                journal,
                self.folder.spark.createDataFrame([], self.stream.schema).limit(0),
            )
            journal.commit()
        return journal

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.option(
            "checkpointLocation", self.folder.path("_checkpoint")
        )
        return writer.outputMode("update").foreachBatch(self._write_batch)

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        journal = Journal(self.folder)
        if batch_id < journal.batch_id:
            raise RuntimeError(
                f"the tables in {self.folder.root} are ahead of the stream's checkpoint"
            )
        if batch_id == journal.batch_id:
            # Force evaluation: stateful operators only commit their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.apply(journal, batch_df)
        journal.commit(batch_id)
