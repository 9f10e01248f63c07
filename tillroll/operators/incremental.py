"""Incrementally update stored tables from lines that may arrive late, out of order or more than once.

Each step finds the incoming lines that are not yet in the journal. Derived tables are then updated from those lines
alone, so the history is never cleaned or aggregated again. Large tables are partitioned, lines by month and the others
by a hash of their key, and a step reads only the affected partitions. Values that change for all customers at once,
such as recency, are computed at read time.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_day, invoice_month
from tillroll.operators.cleaning import (
    normalise_lines,
    filter_dated_lines,
    fill_defaults_and_add_revenue,
    deduplicate_lines,
)
from tillroll.operators.joins import split_by_bloom_filter
from tillroll.operators.rfm import compute_rfm_from_totals, compute_rfm
from tillroll.schema import LINE_COLUMNS, RFM_MEASURES, require_columns
from tillroll.settings import validate_count
from tillroll.sources.journal import Journal
from tillroll.workspace import PARQUET_WRITE_OPTIONS, checkpoint, stage

LINES = "lines"
DELIVERIES = "deliveries"
EARLIER_BATCHES = "earlier_batches"
CUSTOMER_INVOICES = "customer_invoices"
CUSTOMER_TOTALS = "customer_totals"
LATEST_LINE = "latest_line"
DAILY_SALES = "daily_sales"

# Callback that updates one derived table from the cleaned lines that are new in this step.
Update = Callable[[Journal, DataFrame], None]


def load_history(
    journal: Journal, raw_df: DataFrame, updates: Sequence[Update] = ()
) -> None:
    """Run the initial load of the history as the first step, unless a previous run has already committed it."""
    if not journal.has_steps:
        ingest_lines(
            journal, raw_df.withColumn("batch_no", F.lit(None).cast("int")), updates
        )
        journal.commit()


def apply_deliveries(
    journal: Journal,
    feed_df: DataFrame,
    updates: Sequence[Update] = (),
    per_step: int | None = None,
) -> None:
    """Ingest new or changed batches by ``batch_no``, either all at once or ``per_step`` at a time.

    Each batch is recorded with its row count and checksum. A batch that no longer matches its record is reprocessed,
    which appends only its new lines. Lines are never deleted.
    """
    require_columns(feed_df, *LINE_COLUMNS, "batch_no")
    if per_step is not None:
        validate_count("per_step", per_step, 1)
    checksum = F.sum(
        F.xxhash64(F.to_json(F.struct(*LINE_COLUMNS))).cast("decimal(20,0)")
    )
    batches_df = stage(
        feed_df.groupBy("batch_no").agg(
            F.count("*").alias("rows"), checksum.alias("digest")
        )
    )
    while True:
        processed_df = (
            journal.read(DELIVERIES) if DELIVERIES in journal else batches_df.limit(0)
        )
        pending_df = batches_df.join(processed_df, batches_df.columns, "left_anti")
        min_batch_no = pending_df.agg(F.min("batch_no")).first()[0]
        if min_batch_no is None:
            return
        step_batches_df = (
            pending_df
            if per_step is None
            else pending_df.orderBy("batch_no").limit(per_step)
        )
        step_batches_df = journal.upsert(DELIVERIES, step_batches_df, ["batch_no"])
        raw_df = feed_df.filter(F.col("batch_no") >= min_batch_no).join(
            step_batches_df, "batch_no", "left_semi"
        )
        if not processed_df.filter(F.col("batch_no") > min_batch_no).isEmpty():
            _record_earlier_batches(journal, raw_df, min_batch_no)
        ingest_lines(journal, raw_df, updates)
        journal.commit()


def ingest_lines(
    journal: Journal, raw_df: DataFrame, updates: Sequence[Update] = ()
) -> None:
    """Append the new lines from raw input with a ``batch_no`` column and run the updates, without committing.

    Lines are stored normalised and partitioned by month. Duplicates always share a month, so only the months present
    in the input are read. The input is scanned several times but shuffled once. That shuffle leaves the rows in time
    order, so they are written without repartitioning.
    """
    require_columns(raw_df, *LINE_COLUMNS, "batch_no")
    incoming_df = _normalise_incoming_lines(raw_df)
    inserts_df = (
        _find_new_lines(journal, incoming_df)
        if journal.has_steps
        else _deduplicate_lines(incoming_df)
    )
    new_lines = fill_defaults_and_add_revenue(
        journal.append(LINES, inserts_df, partition_by="month", arranged=True)
    )
    for update in updates:
        update(journal, new_lines)


def find_new_rows(
    incoming_df: DataFrame, stored_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows with no stored match on ``join_keys``, using null-safe equality.

    A semi join first reduces the large stored side to the matching rows. If Spark can broadcast the incoming rows,
    the stored side is scanned without a shuffle; otherwise both joins share one shuffle.
    """
    join_condition = _null_safe_join_condition(join_keys)
    matched_df = _add_stored_prefix(stored_df.select(*join_keys)).join(
        incoming_df, join_condition, "left_semi"
    )
    return incoming_df.join(matched_df, join_condition, "left_anti")


def read_stored_lines(journal: Journal) -> DataFrame:
    """Read the cleaned lines with the earliest batch that contained each one, or null for the initial load."""
    lines = journal.read(LINES)
    if EARLIER_BATCHES in journal:
        lines = lines.join(
            _add_stored_prefix(journal.read(EARLIER_BATCHES)),
            _null_safe_join_condition(LINE_COLUMNS),
            "left",
        )
        lines = lines.withColumn(
            "first_batch", F.least("first_batch", "stored_first_batch")
        )
    return fill_defaults_and_add_revenue(lines).select(
        *LINE_COLUMNS, "total_sales", "first_batch"
    )


def update_customer_totals(journal: Journal, new_lines: DataFrame) -> None:
    """Upsert the totals of customers with new lines and update the latest timestamp across all lines.

    Each invoice is counted once, in the step in which it first appears.
    """
    invoice_keys = ["customer_id", "invoice_no"]
    last_seen = F.max("last_seen").alias("last_seen")
    monetary = F.sum("monetary").alias("monetary")
    renamed_df = new_lines.withColumnsRenamed(
        {"invoice_date": "last_seen", "total_sales": "monetary"}
    )
    invoice_deltas_df = stage(
        renamed_df.groupBy(*invoice_keys).agg(last_seen, monetary),
        **PARQUET_WRITE_OPTIONS,
    )

    new_invoices_df = invoice_deltas_df.select(
        *invoice_keys, journal.part_of(*invoice_keys)
    )
    if journal.has_steps:
        candidates_df, _ = split_by_bloom_filter(
            _filter_affected_partitions(
                new_invoices_df, journal.read(CUSTOMER_INVOICES), "part"
            ),
            new_invoices_df,
            invoice_keys,
        )
        new_invoices_df = find_new_rows(new_invoices_df, candidates_df, invoice_keys)
    new_invoices_df = journal.append(
        CUSTOMER_INVOICES, new_invoices_df, partition_by="part"
    )

    timestamps_df = invoice_deltas_df.select("last_seen")
    if journal.has_steps:
        partial_totals_df = invoice_deltas_df.unionByName(
            new_invoices_df.withColumn("frequency", F.lit(1)), allowMissingColumns=True
        )
        customers_df = invoice_deltas_df.select(
            "customer_id", journal.part_of("customer_id")
        ).distinct()
        stored_totals_df = _filter_affected_partitions(
            customers_df, journal.read(CUSTOMER_TOTALS), "part"
        )
        partial_totals_df = partial_totals_df.unionByName(
            stored_totals_df.join(customers_df, "customer_id", "left_semi"),
            allowMissingColumns=True,
        )
        timestamps_df = timestamps_df.union(journal.read(LATEST_LINE))
    else:
        # Every invoice is new in the initial load, so its count and sum can be shuffled in a single row.
        partial_totals_df = invoice_deltas_df.withColumn("frequency", F.lit(1))
    totals_df = partial_totals_df.groupBy("customer_id").agg(
        F.sum("frequency").alias("frequency"), last_seen, monetary
    )
    journal.upsert(
        CUSTOMER_TOTALS,
        totals_df.select("*", journal.part_of("customer_id")),
        ["part", "customer_id"],
        "part",
    )
    journal.replace(LATEST_LINE, timestamps_df.agg(last_seen))


def read_current_rfm(journal: Journal) -> DataFrame:
    """Return the current RFM table. Customers are included only while their stored net spend is positive."""
    return compute_rfm_from_totals(
        journal.read(CUSTOMER_TOTALS).drop("part"), journal.read(LATEST_LINE)
    )


def get_rfm_changes(journal: Journal) -> DataFrame:
    """Return the current RFM table with each customer marked 'new', 'updated' or 'same' since the initial load."""
    totals_struct = F.struct("frequency", "monetary", "last_seen")
    positive_spend_df = journal.read_opening(CUSTOMER_TOTALS).filter(
        F.col("monetary") > 0
    )
    baseline_df = positive_spend_df.select(
        "customer_id", totals_struct.alias("opening")
    )
    change_kind = (
        F.when(F.col("opening").isNull(), "new")
        .when(F.col("opening") == totals_struct, "same")
        .otherwise("updated")
    )
    joined_df = read_current_rfm(journal).join(baseline_df, "customer_id", "left")
    return joined_df.select(
        "customer_id", *RFM_MEASURES, change_kind.alias("change_kind")
    )


def update_daily_sales(journal: Journal, new_lines: DataFrame) -> None:
    """Upsert the totals of days with new lines and zero-fill any gaps in the date range."""
    daily_df = filter_dated_lines(new_lines).select(
        invoice_day(),
        F.col("total_sales").alias("y"),
        F.lit(1).alias("line_count"),
        F.lit(True).alias("changed"),
    )
    if journal.has_steps:
        daily_df = daily_df.unionByName(
            journal.read(DAILY_SALES).withColumn("changed", F.lit(False))
        )
    daily_df = checkpoint(
        daily_df.groupBy("ds").agg(
            F.sum("y").alias("y"),
            F.sum("line_count").alias("line_count"),
            F.bool_or("changed").alias("changed"),
        )
    )
    calendar_df = daily_df.agg(
        F.sequence(F.min("ds"), F.max("ds")).alias("span")
    ).select(F.explode("span").alias("ds"))
    changed_df = (
        calendar_df.join(daily_df, "ds", "left")
        .fillna({"y": 0, "line_count": 0, "changed": True})
        .filter("changed")
    )
    journal.upsert(DAILY_SALES, changed_df.drop("changed"), ["ds"])


def get_restated_days(journal: Journal) -> DataFrame:
    """Return the days that are new or have gained lines since the initial load, with their old and new revenue."""
    baseline_df = journal.read_opening(DAILY_SALES).withColumnsRenamed(
        {"y": "old_y", "line_count": "old_lines"}
    )
    added_count = F.col("line_count") - F.coalesce("old_lines", F.lit(0))
    restated_df = (
        journal.read(DAILY_SALES)
        .join(baseline_df, "ds", "left")
        .filter(F.col("old_y").isNull() | (added_count > 0))
    )
    return restated_df.select(
        "ds", "old_y", F.col("y").alias("new_y"), added_count.alias("added_lines")
    )


def compute_rfm_before_and_after(
    history_df: DataFrame, feed_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute RFM for the raw history alone and combined with a raw feed, in a single pass and without a journal."""
    flagged_df = history_df.select(*LINE_COLUMNS, F.lit(True).alias("in_history"))
    combined_df = flagged_df.union(feed_df.select(*LINE_COLUMNS, F.lit(False)))
    lines = fill_defaults_and_add_revenue(
        deduplicate_lines(
            normalise_lines(combined_df), in_history=F.bool_or("in_history")
        )
    )
    orders_df = stage(
        lines.groupBy("customer_id", "invoice_no", "in_history").agg(
            F.max("invoice_date").alias("invoice_date"),
            F.sum("total_sales").alias("total_sales"),
        )
    )
    return compute_rfm(orders_df.filter("in_history")), compute_rfm(orders_df)


def _record_earlier_batches(
    journal: Journal, raw_df: DataFrame, min_batch_no: int
) -> None:
    """Record a lower ``first_batch`` for stored lines found in out-of-order batches from ``min_batch_no`` onwards."""
    incoming_df = stage(_deduplicate_lines(_normalise_incoming_lines(raw_df)))
    candidates_df = _find_duplicate_candidates(journal, incoming_df).filter(
        F.col("first_batch") > min_batch_no
    )
    is_earlier_match = _null_safe_join_condition(LINE_COLUMNS) & (
        F.col("first_batch") < F.col("stored_first_batch")
    )
    corrections_df = incoming_df.join(
        _add_stored_prefix(candidates_df), is_earlier_match, "left_semi"
    ).drop("month")
    if EARLIER_BATCHES in journal:
        corrections_df = corrections_df.unionByName(journal.read(EARLIER_BATCHES))
    journal.replace(
        EARLIER_BATCHES,
        corrections_df.groupBy(*LINE_COLUMNS).agg(
            F.min("first_batch").alias("first_batch")
        ),
    )


def _normalise_incoming_lines(raw_df: DataFrame) -> DataFrame:
    return normalise_lines(raw_df).select(
        *LINE_COLUMNS, F.col("batch_no").alias("first_batch")
    )


def _deduplicate_lines(lines: DataFrame, **agg_exprs: Column) -> DataFrame:
    return _with_month(
        deduplicate_lines(
            lines, in_time_order=True, first_batch=F.min("first_batch"), **agg_exprs
        )
    )


def _find_new_lines(journal: Journal, incoming_df: DataFrame) -> DataFrame:
    """Return the distinct incoming lines not yet stored, deduplicating against stored candidates in one shuffle."""
    stored_df = stage(
        _find_duplicate_candidates(journal, _with_month(incoming_df)).drop("month"),
        **PARQUET_WRITE_OPTIONS,
    )
    combined_df = incoming_df.withColumn("is_stored", F.lit(False)).unionByName(
        stored_df.withColumn("is_stored", F.lit(True))
    )
    return (
        _deduplicate_lines(combined_df, is_stored=F.bool_or("is_stored"))
        .filter(~F.col("is_stored"))
        .drop("is_stored")
    )


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "month", F.coalesce(invoice_month().cast("string"), F.lit("undated"))
    )


def _find_duplicate_candidates(journal: Journal, incoming_df: DataFrame) -> DataFrame:
    """Return the stored lines that share a customer and timestamp with an incoming line.

    A Bloom filter avoids a shuffle, so the result may include false positives.
    """
    visit_keys = ["invoice_date", F.col("customer_id").cast("string")]
    return split_by_bloom_filter(
        _filter_affected_partitions(incoming_df, journal.read(LINES), "month"),
        incoming_df,
        visit_keys,
    )[0]


def _filter_affected_partitions(
    incoming_df: DataFrame, stored_df: DataFrame, partition_col: str
) -> DataFrame:
    """Prune the stored table to the partitions present in the incoming rows."""
    return stored_df.filter(
        F.col(partition_col).isin(
            [row[0] for row in incoming_df.select(partition_col).distinct().collect()]
        )
    )


def _add_stored_prefix(stored_df: DataFrame) -> DataFrame:
    return stored_df.toDF(*(f"stored_{name}" for name in stored_df.columns))


def _null_safe_join_condition(join_keys: Sequence[str]) -> Column:
    return reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(f"stored_{key}")) for key in join_keys),
    )
