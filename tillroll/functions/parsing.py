"""Lenient parsers for raw cell values. Unparseable values become null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from tillroll.schema import AMOUNT

NUMBER_LIMIT = 10**14

_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_YEAR_FIRST_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_MONTH_FIRST_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)


def parse_timestamp(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` (with optional ``HH:mm:ss``) or ``M/d/yyyy H:mm`` as ``timestamp_ntz``.

    If that fails, try each Spark datetime pattern in ``fallback_formats`` in order.
    """
    text = F.trim(text)
    year_first = F.when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 $4:00"),
    )
    return F.coalesce(
        year_first.try_cast("timestamp_ntz"),
        *(_parse_with_format(text, pattern) for pattern in fallback_formats),
    )


def to_timestamp(cell: Column, cell_type: DataType) -> Column:
    """Convert a string, date or timestamp column to ``timestamp_ntz``."""
    return (
        parse_timestamp(cell)
        if isinstance(cell_type, StringType)
        else cell.try_cast("timestamp_ntz")
    )


def to_amount(cell: Column, cell_type: DataType) -> Column:
    """Cast finite numbers below 1e14 in magnitude to ``AMOUNT``, rounding half up to four places; otherwise null."""
    return (
        _sanitise_numeric_string(cell) if isinstance(cell_type, StringType) else cell
    ).try_cast(AMOUNT)


def to_customer_id(cell: Column, cell_type: DataType) -> Column:
    """Normalise customer IDs by truncating numeric IDs to their integer part and leaving others unchanged.

    Each value is normalised independently, so the result never depends on other rows.
    """
    if isinstance(cell_type, IntegralType):
        return cell
    text = cell.cast("string")
    # Truncate to one decimal place so a long fraction like .999... cannot round up to the next ID.
    truncated = F.regexp_replace(
        _sanitise_numeric_string(text), r"(\.[0-9])[0-9]++ *\z", "$1"
    )
    integer_part = truncated.try_cast("decimal(38,24)").cast("long")
    return F.coalesce(integer_part.cast("string"), text)


def _parse_with_format(text: Column, pattern: str) -> Column:
    """Parse to ``timestamp_ntz`` via UTC, since the session time zone would shift times that fall in a DST gap."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(utc_timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def _sanitise_numeric_string(text: Column) -> Column:
    """Null out non-numeric or out-of-range strings. Near-zero values become '0': casting '1e-999999' is very slow."""
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(magnitude < 1e-9, "0").when(magnitude <= NUMBER_LIMIT, text),
    )
