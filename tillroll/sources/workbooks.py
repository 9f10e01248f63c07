"""Parse uploaded .xlsx workbooks into raw invoice lines.

Workbooks are not splittable, so parsing is parallelised by file; the format limits a sheet to about a million rows.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.parsing import parse_timestamp
from tillroll.schema import UPLOAD_HEADERS, require_columns
from tillroll.sources import xlsx
from tillroll.sources.uploads import IngestResult
from tillroll.workspace import stage

WORKBOOK_HEADERS = {**UPLOAD_HEADERS, "OrderNote": "order_note"}
CELL_COLUMNS = tuple(WORKBOOK_HEADERS.values())
EXTRA_COLUMNS = "extra_columns"
BATCH_ROWS = 10_000

# Pickle the xlsx module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def parse_workbooks(uploads: DataFrame, keep_extra_columns: bool = False) -> DataFrame:
    """Parse each workbook once, returning a row per line and a metadata row with null ``row_no`` per file."""
    require_columns(uploads, "upload_id", "file_name", "file_bytes")
    cell_columns = (
        (*CELL_COLUMNS, EXTRA_COLUMNS) if keep_extra_columns else CELL_COLUMNS
    )
    schema = StructType.fromDDL(
        f"upload_id bigint, row_no int, {', '.join(f'{name} string' for name in cell_columns)}, "
        "file_name string, headers array<string>, data_rows bigint, error_text string"
    )
    arrow_schema = to_arrow_schema(schema)
    read_sheet = xlsx.read_sheet

    def build_batch(
        upload_id: int, column_names: tuple[str, ...], rows: list[tuple]
    ) -> pa.RecordBatch:
        columns = {
            field.name: pa.nulls(len(rows), field.type) for field in arrow_schema
        }
        columns |= zip(column_names, zip(*rows, strict=True), strict=True)
        return pa.RecordBatch.from_pydict(
            {**columns, "upload_id": [upload_id] * len(rows)}, arrow_schema
        )

    def parse_file(
        upload_id: int, file_name: str, content: bytes
    ) -> Iterator[pa.RecordBatch]:
        try:
            headers, rows = read_sheet(
                content, list(WORKBOOK_HEADERS), "InvoiceDate", keep_extra_columns
            )
        except MemoryError:
            raise
        except Exception as error:
            # Corrupt archives and XML raise too many exception types to list; treat all but MemoryError as a bad file.
            yield build_batch(
                upload_id,
                ("file_name", "error_text"),
                [(file_name, f"{type(error).__name__}: {error}")],
            )
            return
        yield build_batch(
            upload_id,
            ("file_name", "headers", "data_rows"),
            [(file_name, headers, len(rows))],
        )
        for start in range(0, len(rows), BATCH_ROWS):
            yield build_batch(
                upload_id, ("row_no", *cell_columns), rows[start : start + BATCH_ROWS]
            )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for upload in zip(*batch.columns, strict=True):
                yield from parse_file(*(field.as_py() for field in upload))

    return uploads.select("upload_id", "file_name", "file_bytes").mapInArrow(
        parse_partition, schema
    )


def extract_lines(parsed_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Extract invoice lines from ``parse_workbooks`` output. Cell values remain strings, except ``invoice_date``."""
    lines = parsed_df.where(F.col("row_no").isNotNull()).drop(
        "file_name", "headers", "data_rows", "error_text"
    )
    return lines.withColumn(
        "invoice_date", parse_timestamp(F.col("invoice_date"), date_formats)
    )


def get_file_statuses(parsed_df: DataFrame) -> DataFrame:
    """Classify each file in ``parse_workbooks`` output as 'unreadable', 'incomplete' (missing headers) or 'ok'."""
    missing = F.array_join(F.array_except(F.lit(list(UPLOAD_HEADERS)), "headers"), ",")
    status = (
        F.when(F.col("error_text").isNotNull(), "unreadable")
        .when(missing != "", "incomplete")
        .otherwise("ok")
    )
    return parsed_df.where(F.col("row_no").isNull()).select(
        "upload_id",
        "file_name",
        status.alias("status"),
        missing.alias("missing_columns"),
        "data_rows",
        "error_text",
    )


def filter_unreadable_files(statuses: DataFrame) -> DataFrame:
    """Filter ``get_file_statuses`` output to the unreadable files that should be quarantined."""
    return statuses.where(F.col("status") == "unreadable").select(
        "upload_id", "file_name", "error_text"
    )


def read_workbooks(
    uploads: DataFrame,
    date_formats: Sequence[str] = (),
    keep_extra_columns: bool = False,
) -> IngestResult:
    """Return the lines of all readable workbooks, including duplicates, and quarantine the unreadable files."""
    parsed_df = stage(parse_workbooks(uploads, keep_extra_columns))
    return IngestResult(
        extract_lines(parsed_df, date_formats),
        filter_unreadable_files(get_file_statuses(parsed_df)),
    )
