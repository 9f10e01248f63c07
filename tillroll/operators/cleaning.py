"""Clean raw invoice lines, typed or all strings, into the table that every analysis reads.

Step order matters. Deduplication runs after dates, descriptions and customer ids are normalised, but before invalid
numbers default to 0, so two lines that differ only by 'abc' versus '0' are both kept. A step is skipped if its column
is missing. Extra columns pass through and are included in the duplicate comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tillroll.functions.amounts import sum_or_zero, sum_where
from tillroll.functions.parsing import to_amount, to_customer_id, to_timestamp
from tillroll.operators.joins import split_by_bloom_filter
from tillroll.partitioning import Layout
from tillroll.schema import AMOUNT, UNKNOWN_CODE, UNKNOWN_DESCRIPTION, require_columns
from tillroll.workspace import stage

CleaningRule = Callable[[Column, DataType], Column]

# A visit is one customer at one timestamp. Duplicate lines, and usually all lines of an invoice, share a visit.
VISIT_KEYS = ("invoice_date", "customer_id")


def clean_lines(raw_df: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the deduplicated lines that have a customer, with exact signed revenue in ``total_sales``.

    Returns, zero-price lines and undated lines are kept. The output is partitioned by visit, ready for large
    aggregations. With ``in_place``, only duplicate candidates are shuffled, but the input is scanned several times,
    so pass a materialised table.
    """
    # Cast ids to string before the shuffle so that a later aggregation by visit can reuse the partitioning.
    lines = _apply_rules(normalise_lines(raw_df), customer_id=_to_string)
    if not in_place:
        return fill_defaults_and_add_revenue(deduplicate_lines(lines))
    candidates_df, unique_df = _split_duplicate_candidates(lines)
    return fill_defaults_and_add_revenue(
        unique_df.union(deduplicate_lines(stage(candidates_df)))
    )


def deduplicate_lines(
    lines: DataFrame, in_time_order: bool = False, **merged: Column
) -> DataFrame:
    """Deduplicate normalised lines. The ``merged`` columns are aggregated across duplicates instead of compared.

    A single shuffle co-locates each visit, so the data compresses well and per-invoice sums are partially aggregated
    before the next shuffle. A visit too large for one task is pre-aggregated and partitioned by all columns, so
    neither a large customer nor a heavily duplicated line causes skew. Detecting those visits triggers one eager scan
    of the visit columns.
    """

    def merge_duplicates(df: DataFrame) -> DataFrame:
        if not merged:
            return df.distinct()
        dedup_cols = (
            _quote_identifier(name) for name in df.columns if name not in merged
        )
        return df.groupBy(*dedup_cols).agg(
            *(agg_expr.alias(name) for name, agg_expr in merged.items())
        )

    keys = [name for name in VISIT_KEYS if name in lines.columns]
    # Keep invoice-level columns adjacent so that they compress together.
    reordered_df = _select_columns(
        lines,
        sorted(
            lines.columns,
            key=lambda name: name not in (*VISIT_KEYS, "invoice_no", "country"),
        ),
    )
    deduplicated_df = (
        Layout.of(reordered_df, keys).group(
            reordered_df, merge_duplicates, in_time_order
        )
        if keys
        else merge_duplicates(reordered_df)
    )
    return _select_columns(deduplicated_df, lines.columns)


def normalise_lines(raw_df: DataFrame) -> DataFrame:
    """Drop lines without a customer and normalise the rest for deduplication."""
    if "customer_id" in raw_df.columns:
        raw_df = raw_df.filter(_has_customer(raw_df))
    return _normalise_columns(raw_df)


def fill_defaults_and_add_revenue(lines: DataFrame) -> DataFrame:
    """Fill missing or invalid values in normalised, deduplicated lines and add ``total_sales``."""
    lines = _apply_rules(
        lines,
        invoice_no=_code_or_unknown,
        stock_code=_code_or_unknown,
        quantity=_amount_or_zero,
        unit_price=_amount_or_zero,
        customer_id=_to_string,
    )
    if {"quantity", "unit_price"} <= set(lines.columns):
        lines = lines.withColumn("total_sales", F.col("quantity") * F.col("unit_price"))
    return lines


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Return one row with counts of dropped and repaired lines, and the revenue of lines without a customer."""
    require_columns(
        raw_df, "invoice_no", "quantity", "invoice_date", "unit_price", "customer_id"
    )
    quantity, price = (
        to_amount(F.col(name), raw_df.schema[name].dataType)
        for name in ("quantity", "unit_price")
    )
    lines = _normalise_columns(raw_df.withColumn("_kept", _has_customer(raw_df)))
    has_customer = F.col("_kept")
    row_count = F.col("_copies")
    deduplicated_df = lines.groupBy(*(f"`{name}`" for name in lines.columns)).agg(
        F.count("*").alias("_copies"),
        F.sum(F.when(~has_customer, quantity * price)).alias("_anonymous_sales"),
    )
    return deduplicated_df.agg(
        sum_or_zero(row_count).alias("raw_rows"),
        sum_where(~has_customer, row_count).alias("anonymous_rows"),
        sum_where(has_customer, row_count - 1).alias("repeated_rows"),
        F.count_if(has_customer).alias("kept_rows"),
        F.count_if(has_customer & F.col("invoice_date").isNull()).alias("undated_rows"),
        F.count_if(has_customer & F.col("invoice_no").isNull()).alias(
            "unnumbered_rows"
        ),
        F.count_if(has_customer & quantity.isNull()).alias("bad_quantities"),
        F.count_if(has_customer & price.isNull()).alias("bad_prices"),
        sum_or_zero("_anonymous_sales").alias("anonymous_sales"),
    )


def is_purchase() -> Column:
    """Return a predicate on cleaned lines that matches paid sales and excludes returns, gifts and corrections."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Return the cleaned lines with a positive quantity and price."""
    require_columns(lines, "quantity", "unit_price")
    return lines.filter(is_purchase())


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the cleaned lines with a non-null ``invoice_date``."""
    require_columns(lines, "invoice_date")
    return lines.filter(F.col("invoice_date").isNotNull())


def _split_duplicate_candidates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into duplicate candidates and unique lines, shuffling only their row hashes.

    Hash collisions are harmless: they only add candidates, which are later compared on all columns.
    """
    hashed_df = lines.withColumn(
        "_digest", F.xxhash64(*map(_quote_identifier, lines.columns))
    )
    digests_df = hashed_df.select("_digest")
    counts_df = Layout.of(digests_df, ["_digest"]).group(
        digests_df, lambda df: df.groupBy("_digest").count()
    )
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, counts_df.filter(F.col("count") > 1), ["_digest"]
    )
    return candidates_df.drop("_digest"), unique_df.drop("_digest")


def _has_customer(raw_df: DataFrame) -> Column:
    customer_id = F.col("customer_id")
    if isinstance(raw_df.schema["customer_id"].dataType, (DoubleType, FloatType)):
        return customer_id.isNotNull() & ~F.isnan(customer_id)
    return customer_id.isNotNull()


def _normalise_columns(raw_df: DataFrame) -> DataFrame:
    return _apply_rules(
        raw_df,
        invoice_date=to_timestamp,
        description=lambda cell, _: F.coalesce(
            cell.cast("string"), F.lit(UNKNOWN_DESCRIPTION)
        ),
        customer_id=to_customer_id,
    )


def _select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*map(_quote_identifier, columns))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _to_string(cell: Column, _: DataType) -> Column:
    return cell.cast("string")


def _code_or_unknown(cell: Column, _: DataType) -> Column:
    return F.coalesce(cell.cast("string"), F.lit(UNKNOWN_CODE))


def _amount_or_zero(cell: Column, cell_type: DataType) -> Column:
    return F.coalesce(to_amount(cell, cell_type), F.lit(0).cast(AMOUNT))


def _apply_rules(df: DataFrame, **rules: CleaningRule) -> DataFrame:
    fields = [field for field in df.schema if field.name in rules]
    return df.withColumns(
        {
            field.name: rules[field.name](F.col(field.name), field.dataType)
            for field in fields
        }
    )
