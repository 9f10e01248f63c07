"""Match returns to their original purchases in last-in, first-out (LIFO) order.

A lot is one combination of customer, stock code and unit price. It can be matched in a single pass with a stack, but
may be too large for one task, so events are range-partitioned evenly and each partition is matched independently. A lot
that spans partitions leaves unmatched returns followed by unmatched purchases in each. Matching only their totals gives
the units each partition takes from each earlier one, and each of these transfers is then matched independently.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.joins import BLOOM_FILTER_WORDS, split_by_bloom_filter
from tillroll.schema import require_columns
from tillroll.workspace import stage

LOT = ["customer_id", "stock_code", "unit_price"]
INVOICE = ["invoice_no", "invoice_date"]

_UNITS = "decimal(27,4)"
# Above this many returned lots, the Bloom filter passes so many purchases that staging them would save little I/O.
_SIFTED_LOTS = 10 * BLOOM_FILTER_WORDS


class ReturnMatchResult(NamedTuple):
    """The units matched per return and purchase, and every purchase with its ``units`` and remaining ``units_left``."""

    matches: DataFrame
    kept_purchases: DataFrame


def match_returns(lines: DataFrame) -> ReturnMatchResult:
    """Match returns to purchases. Priced lines with the same lot, invoice, timestamp and sign form one event.

    Returns are matched in order against purchases dated at or before them. Any unmatched remainder produces a row with
    a null purchase, as does an entire undated return. Undated purchases are never matched.
    """
    require_columns(lines, *LOT, *INVOICE, "quantity")
    priced = lines.where((F.col("unit_price") > 0) & (F.col("quantity") != 0))
    by_event = priced.groupBy(
        *LOT, *INVOICE, (F.col("quantity") < 0).alias("is_return")
    )
    events = stage(by_event.agg(F.abs(F.sum("quantity")).cast(_UNITS).alias("units")))

    returns = stage(events.where("is_return"))
    is_dated = F.col("invoice_date").isNotNull()
    returned_lots = stage(returns.where(is_dated).select(*LOT).distinct())
    candidates, unreturned = split_by_bloom_filter(
        events.where("not is_return"), returned_lots, LOT
    )
    if returned_lots.count() <= _SIFTED_LOTS:
        candidates = stage(candidates)
    matchable = (
        candidates.unionByName(returns)
        .where(is_dated)
        .join(returned_lots, LOT, "left_semi")
    )
    sort_keys = [*LOT, "invoice_date", "is_return", "invoice_no"]
    id_cols = {
        "event": F.monotonically_increasing_id(),
        "range": F.spark_partition_id(),
    }
    indexed = stage(
        matchable.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_cols)
    )

    def invoice_cols(prefix: str) -> list[Column]:
        return [
            F.col("invoice_no").alias(f"{prefix}_no"),
            F.col("invoice_date").alias(f"{prefix}_date"),
        ]

    matches = stage(
        _match_all(indexed.withColumn("lot", F.to_json(F.struct(*LOT))))
        .join(
            indexed.select(
                F.col("event").alias("taker"), *LOT, *invoice_cols("return")
            ),
            "taker",
        )
        # Avoid skew on null join keys: an unmatched return uses its own event ID, which matches no purchase.
        .withColumn("giver", F.coalesce("giver", "taker"))
        .join(
            indexed.where("not is_return").select(
                F.col("event").alias("giver"), *invoice_cols("purchase")
            ),
            "giver",
            "left",
        )
        .select(
            *LOT, "return_no", "return_date", "purchase_no", "purchase_date", "units"
        )
        .unionByName(
            returns.where(~is_dated).select(*LOT, *invoice_cols("return"), "units"),
            True,
        )
    )
    deductions = matches.where(F.col("purchase_date").isNotNull()).withColumn(
        "units", -F.col("units")
    )
    purchases, never_returned = (
        df.select(*LOT, *invoice_cols("purchase"), "units")
        for df in (candidates, unreturned)
    )
    purchase_keys = [*LOT, "purchase_no", "purchase_date"]
    maybe_matched, unmatched = split_by_bloom_filter(
        purchases, deductions, purchase_keys
    )
    by_purchase = maybe_matched.unionByName(
        deductions.select(*purchases.columns)
    ).groupBy(*purchase_keys)
    net_purchases = by_purchase.agg(
        F.max("units").alias("units"), F.sum("units").alias("units_left")
    )
    returned_sales = F.col("units").cast("decimal(19,4)") * F.col("unit_price")
    return ReturnMatchResult(
        matches.withColumn("returned_sales", returned_sales),
        net_purchases.unionByName(
            unmatched.unionByName(never_returned).withColumn(
                "units_left", F.col("units")
            )
        ),
    )


def _match_all(events: DataFrame) -> DataFrame:
    """Return ``units`` per return ID (``taker``) and purchase ID (``giver``); one ID is null for unmatched units."""
    local_matches = stage(_match_with_stack(events, "lot", "range"))
    spanning_lots = stage(
        events.groupBy("lot")
        .agg((F.min("range") < F.max("range")).alias("spans"))
        .where("spans")
    )
    # Safe to broadcast: the number of lots that span partitions is bounded by the partition count.
    flagged = local_matches.join(F.broadcast(spanning_lots), "lot", "left")
    is_pending = F.expr("spans is not null and (taker is null or giver is null)")
    is_return = F.col("taker").isNotNull().alias("is_return")
    event_id = F.coalesce("taker", "giver").alias("event")
    unmatched = stage(
        flagged.where(is_pending).select("lot", "range", is_return, event_id, "units")
    )
    match_dfs = [
        flagged.where(~is_pending),
        _match_with_stack(_split_unmatched_into_transfers(unmatched), "stack"),
    ]
    within_partition, cross_partition = (
        df.select("taker", "giver", "units") for df in match_dfs
    )
    return within_partition.union(cross_partition)


def _split_unmatched_into_transfers(unmatched: DataFrame) -> DataFrame:
    """Split unmatched events by transfer, with one ``stack`` key per pair of partitions that exchange units.

    A partition's returns are allocated in event order and its purchases in reverse order, both starting with the
    nearest partition. Events and transfers then become intervals of cumulative units that can be joined on overlap.
    """
    group_keys = ["lot", "range", "is_return"]
    totals = unmatched.groupBy(*group_keys).agg(
        F.sum("units").cast(_UNITS).alias("units")
    )
    event_id = 2 * F.col("range") + (~F.col("is_return")).cast("long")
    range_matches = _match_with_stack(totals.withColumn("event", event_id), "lot")
    transfers = range_matches.withColumn(
        "own", F.explode(F.array_compact(F.array("taker", "giver")))
    ).select(
        "lot",
        F.expr("own div 2").alias("range"),
        (F.col("own") % 2 == 0).alias("is_return"),
        F.to_json(F.struct("lot", "taker", "giver")).alias("transfer"),
        (F.col("taker") - F.col("giver")).alias("distance"),
        "units",
    )

    def to_intervals(df: DataFrame, order_by: Column, prefix: str) -> DataFrame:
        end = (
            F.sum("units")
            .over(Window.partitionBy(*group_keys).orderBy(order_by))
            .cast(_UNITS)
        )
        return df.withColumns(
            {f"{prefix}_end": end, f"{prefix}_start": end - F.col("units")}
        ).drop("units")

    event_intervals = to_intervals(
        unmatched,
        F.when(F.col("is_return"), F.col("event")).otherwise(-F.col("event")),
        "event",
    )
    # Safe to broadcast: only a few rows per partition.
    transfer_intervals = F.broadcast(
        to_intervals(transfers, F.asc_nulls_last("distance"), "transfer")
    )
    overlap = F.least("event_end", "transfer_end") - F.greatest(
        "event_start", "transfer_start"
    )
    allocations = event_intervals.join(transfer_intervals, group_keys).where(
        overlap > 0
    )
    return allocations.withColumns(
        {"stack": F.col("transfer"), "units": overlap.cast(_UNITS)}
    )


def _match_with_stack(events: DataFrame, *keys: str) -> DataFrame:
    """Run LIFO matching in event ID order within each group of ``keys``. The result includes the key columns."""
    schema = StructType(
        [
            *events.select(*keys).schema,
            *StructType.fromDDL(f"taker long, giver long, units {_UNITS}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def match_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group_rows in groupby(rows, key=lambda row: row[: len(keys)]):
            stack = []
            for *_, event_id, is_return, units in group_rows:
                if not is_return:
                    stack.append((event_id, units))
                while is_return and units:
                    purchase_id, available = stack.pop() if stack else (None, units)
                    yield *group_key, event_id, purchase_id, min(units, available)
                    if available > units:
                        stack.append((purchase_id, available - units))
                    units -= min(units, available)
            yield from (
                (*group_key, None, purchase_id, available)
                for purchase_id, available in stack
            )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for output_rows in batched(match_rows(rows), 10_000):
            yield pa.record_batch(
                list(zip(*output_rows, strict=True)), schema=arrow_schema
            )

    partitioned = events.select(*keys, "event", "is_return", "units").repartition(*keys)
    return partitioned.sortWithinPartitions(*keys, "event").mapInArrow(
        match_batches, schema
    )
