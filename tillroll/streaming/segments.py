"""Compute customer RFM metrics and segments from a stream of invoice lines, starting from the stored history."""

from pyspark.sql import DataFrame

from tillroll.operators.incremental import (
    load_history,
    read_current_rfm,
    ingest_lines,
    update_customer_totals,
)
from tillroll.operators.segments import SegmentModel
from tillroll.schema import RFM_MEASURES
from tillroll.sources.journal import Journal
from tillroll.sources.tables import OutputFolder
from tillroll.streaming.feeds import JournalWriter

FEED_CUSTOMERS = "feed_customers"


def prepare_history(
    history: DataFrame, labels: DataFrame, folder: OutputFolder
) -> None:
    """Store the historical lines and customer totals, and save the scaler and centroids, which are never refitted."""

    def save_model(journal: Journal, _: DataFrame) -> None:
        SegmentModel.from_labels(read_current_rfm(journal), labels).save(folder)

    load_history(Journal(folder), history, [update_customer_totals, save_model])


def customer_totals_writer(stream: DataFrame, folder: OutputFolder) -> JournalWriter:
    """Create a writer that upserts totals for only the customers in each micro-batch.

    Lines are deduplicated against the stored table, because streaming state would have to hold the entire history.
    """

    def upsert_customers(journal: Journal, batch_df: DataFrame) -> None:
        ingest_lines(journal, batch_df, [update_customer_totals])
        customers = (
            batch_df.select(batch_df.customer_id.cast("string")).dropna().distinct()
        )
        journal.upsert(FEED_CUSTOMERS, customers, ["customer_id"])

    return JournalWriter(stream, folder, upsert_customers)


def get_customer_segments(journal: Journal) -> DataFrame:
    """Return the RFM metrics and segment of each customer seen in the stream.

    Both are computed on read, because a new line can change every customer's recency.
    """
    rfm_df = read_current_rfm(journal).join(
        journal.read(FEED_CUSTOMERS), "customer_id", "left_semi"
    )
    segmented_df = SegmentModel.load(journal.folder).assign(rfm_df, "segment_no")
    return segmented_df.select("customer_id", *RFM_MEASURES, "segment_no")
