"""Jobs that load historical data once and then apply feed deliveries incrementally.

Rerun a job with the same ``output_dir`` to resume after an interruption or to process deliveries that are new or have
additional rows. ``per_step`` limits the number of deliveries per commit.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.amounts import as_doubles
from tillroll.operators import incremental
from tillroll.sources.journal import Journal
from tillroll.sources.tables import OutputFolder, read_table


def cleaned_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_step: int | None = None,
) -> DataFrame:
    """Merge new deliveries into the stored cleaned table, deduplicating against existing lines."""
    return as_doubles(
        incremental.read_stored_lines(
            _run_incremental_load(spark, data_dir, output_dir, per_step)
        )
    )


def rfm_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_step: int | None = None,
) -> DataFrame:
    """Upsert into the stored RFM table and flag customers that are new or updated since the historical load."""
    journal = _run_incremental_load(
        spark, data_dir, output_dir, per_step, incremental.update_customer_totals
    )
    return as_doubles(incremental.get_rfm_changes(journal))


def daily_sales_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_step: int | None = None,
) -> DataFrame:
    """Restate the stored daily revenue with new and late-arriving lines, and report the days that changed."""
    journal = _run_incremental_load(
        spark, data_dir, output_dir, per_step, incremental.update_daily_sales
    )
    return as_doubles(incremental.get_restated_days(journal))


def _run_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    per_step: int | None,
    *updates: incremental.Update
) -> Journal:
    journal = Journal(OutputFolder(spark, output_dir))
    incremental.load_history(
        journal, read_table(spark, data_dir, "invoice_lines"), updates
    )
    incremental.apply_deliveries(
        journal, read_table(spark, data_dir, "invoice_feed"), updates, per_step
    )
    return journal
