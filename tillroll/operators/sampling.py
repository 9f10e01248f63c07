"""Deterministic customer sampling. Rows are ordered by a seeded hash of the ID, so only the set of IDs matters."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import add_row_numbers, get_top_n_per_group
from tillroll.schema import require_columns
from tillroll.settings import SEED, TEST_FRACTION, validate_count, validate_fraction


def train_test_split(
    customers: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` and both split sizes. Exactly ``test_fraction``, rounded up, is 'test'; the rest 'train'."""
    validate_fraction("test_fraction", test_fraction)
    shuffled, row_count = add_row_numbers(
        customers, _random_order(customers, "holdout", seed)
    )
    test_count = math.ceil(Fraction(str(test_fraction)) * row_count)
    return shuffled.select(
        *customers.columns,
        F.when(F.col("place") <= test_count, "test")
        .otherwise("train")
        .alias("split_name"),
        F.lit(row_count - test_count).cast("long").alias("train_rows"),
        F.lit(test_count).cast("long").alias("test_rows"),
    )


def filter_split(split_df: DataFrame, split_name: str) -> DataFrame:
    """Return the 'train' or 'test' rows from the output of ``train_test_split``."""
    return split_df.filter(F.col("split_name") == split_name)


def assign_folds(customers: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold_no``; fold sizes differ by at most one customer."""
    validate_count("folds", num_folds, 2)
    shuffled, _ = add_row_numbers(customers, _random_order(customers, "folds", seed))
    return shuffled.select(
        *customers.columns, (F.col("place") % num_folds).cast("int").alias("fold_no")
    )


def sample_per_group(
    customers: DataFrame, group_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` customers per group without replacement, keeping smaller groups in full."""
    return get_top_n_per_group(
        customers, group_col, _random_order(customers, "sample", seed), size
    ).drop("place")


def _random_order(customers: DataFrame, salt: str, seed: int) -> list[Column]:
    require_columns(customers, "customer_id")
    return [F.xxhash64(F.lit(seed), F.lit(salt), "customer_id"), F.col("customer_id")]
