"""Arithmetic on exact decimal amounts."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.schema import MONEY

CENT = Decimal("0.01")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(F.when(condition, _to_column(amount)))


def exact_difference(left: Column | str, right: Column | str) -> Column:
    """Subtract two sums exactly. Both are cast to ``MONEY``, as maximum precision would lose the last decimal place."""
    return _to_column(left).cast(MONEY) - _to_column(right).cast(MONEY)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, as decimal division keeps only six places. Return null unless the denominator is positive."""
    denominator = _to_column(denominator)
    return F.when(
        denominator > 0,
        _to_column(numerator).cast("double") / denominator.cast("double"),
    )


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return the exact mean of non-negative values, rounded half to even to two decimal places.

    Rounding is based on the remainder to avoid double-rounding errors for means close to a tie.
    """
    one_cent_total = count * F.lit(CENT)
    remainder = total.cast(MONEY) % (one_cent_total * 2)
    even_cents = (total.cast(MONEY) - remainder) / count
    extra_cents = (
        F.when(remainder * 2 <= one_cent_total, 0)
        .when(remainder * 2 < one_cent_total * 3, 1)
        .otherwise(2)
    )
    return even_cents + extra_cents * F.lit(CENT)


def as_doubles(frame: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Reports do this last, after all sums and comparisons."""
    return convert_decimals(frame, lambda amount: amount.cast("double"))


def convert_decimals(
    frame: DataFrame, convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to every decimal column."""
    decimal_cols = [
        field.name for field in frame.schema if isinstance(field.dataType, DecimalType)
    ]
    return frame.withColumns(
        {name: convert(F.col(f"`{name}`")) for name in decimal_cols}
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
