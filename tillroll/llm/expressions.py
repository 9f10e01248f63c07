"""Column expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate the common subexpression in every lambda and conditional branch.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def extract_first_group(text: Column, pattern: str) -> Column:
    """Extract the first regex capture group, or null if it is empty or the pattern does not match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
