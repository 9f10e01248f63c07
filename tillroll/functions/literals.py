"""Literal expressions for small nested values."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, element_type: str) -> Column:
    """Convert a possibly nested list to a single array literal.

    ``F.lit`` builds one expression per element. A single literal is faster to plan, and lets an iterative job reuse its
    generated code when only the values change.
    """
    return F.from_json(
        F.lit(json.dumps(values, default=str)),
        f"array<{element_type}>",
        {"mode": "FAILFAST"},
    )
