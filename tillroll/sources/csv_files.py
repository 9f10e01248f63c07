"""Read and write invoice lines as RFC 4180 CSV: quotes are escaped by doubling and backslashes are literal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.amounts import convert_decimals
from tillroll.functions.parsing import parse_timestamp
from tillroll.schema import LINE_COLUMNS, UPLOAD_HEADERS, require_columns
from tillroll.sources.tables import OutputFolder
from tillroll.sources.uploads import IngestResult
from tillroll.workspace import stage

# These patterns never backtrack, so they run in linear time and constant stack space for fields of any length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_NEXT_FIELD = rf"\G,({_FIELD})"
_QUOTED_FIELD = rf'\A"({_INSIDE_QUOTES})"'
_UNCLOSED_FIELD = rf'\A"{_INSIDE_QUOTES}\z'

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_csv_uploads(
    uploads: DataFrame, date_formats: Sequence[str] = ()
) -> IngestResult:
    """Parse uploaded CSV files into raw invoice lines, quarantining malformed records with an error message.

    A file is rejected entirely if its first record is not the expected header. All fields except the invoice
    timestamp remain strings, and empty fields become null.
    """
    require_columns(uploads, "upload_id", "file_name", "file_text")
    records = stage(_parse_and_validate_records(uploads))
    column_exprs = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in enumerate(LINE_COLUMNS)
    }
    column_exprs["invoice_date"] = parse_timestamp(
        column_exprs["invoice_date"], date_formats
    )
    is_rejected = F.col("error_text").isNotNull()
    valid_df = records.filter(~is_rejected & (F.col("record_no") > 0))
    return IngestResult(
        valid_df.select(
            "upload_id", *(expr.alias(name) for name, expr in column_exprs.items())
        ),
        records.filter(is_rejected).select(
            "upload_id", "file_name", "record_no", "error_text", "record_text"
        ),
    )


def export_csv(lines: DataFrame, folder: OutputFolder, name: str) -> None:
    """Write CSV files with headers, overwriting any previous export. Nulls and empty strings are indistinguishable."""
    formatted_df = convert_decimals(lines, _strip_trailing_zeros)
    folder.replace(name, formatted_df.write.options(**_DIALECT, emptyValue="").csv)


def read_export(folder: OutputFolder, name: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv``, failing on any header or record that does not match the schema."""
    reader = folder.spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(folder.location(name), schema)


def _parse_and_validate_records(uploads: DataFrame) -> DataFrame:
    """Return one row per record, with ``fields`` if valid or the raw text and error if not. The header is record 0."""
    files = uploads.withColumn(
        "records", F.regexp_extract_all("file_text", F.lit(_NEXT_RECORD), 1)
    )
    has_header = _unquote(_split_fields(F.get("records", 0))) == F.lit(
        list(UPLOAD_HEADERS)
    )
    files = files.withColumn(
        "file_error",
        F.when(F.size("records") == 0, "empty file").when(
            ~has_header, "unexpected header"
        ),
    )
    records_to_parse = F.when(F.col("file_error").isNull(), F.col("records")).otherwise(
        F.slice("records", 1, 1)
    )
    exploded_records = F.posexplode_outer(records_to_parse).alias("record_no", "text")
    records = files.select("upload_id", "file_name", "file_error", exploded_records)

    field_count = F.size("raw_fields")
    record_error = F.when(
        F.get("raw_fields", field_count - 1).rlike(_UNCLOSED_FIELD), "unclosed quote"
    ).when(
        field_count != len(LINE_COLUMNS),
        F.format_string(f"%d fields instead of {len(LINE_COLUMNS)}", field_count),
    )
    is_valid = F.col("error_text").isNull()
    return (
        # Only record splitting needs a whole file in one task; rebalance to parse a large file's records in parallel.
        records.hint("rebalance")
        .withColumn("raw_fields", _split_fields(F.col("text")))
        .withColumn("error_text", F.coalesce("file_error", record_error))
        .select(
            "upload_id",
            "file_name",
            "record_no",
            "error_text",
            F.when(is_valid, _unquote(F.col("raw_fields"))).alias("fields"),
            F.when(~is_valid, F.col("text")).alias("record_text"),
        )
    )


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_NEXT_FIELD), 1)


def _unquote(fields: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    return F.transform(fields, unquote_field)


def _strip_trailing_zeros(amount: Column) -> Column:
    """Format a decimal as a string without trailing fractional zeros."""
    text = amount.cast("string")
    trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    # With ANSI mode off, Spark formats zero and very small amounts in scientific notation.
    return (
        F.when(amount == 0, "0")
        .when(text.contains(".") & ~text.contains("E"), trimmed)
        .otherwise(text)
    )
