"""Tests for in-place deduplication on synthetic data.

Jobs that do not need to group full rows must avoid shuffling them and still return the same rows.
"""

import pytest
from pyspark.sql import functions as F

from tests.comparing import LARGE_DATA_CONF, configured
from tests.test_growth import raw_lines
from tests.watching import watched
from tillroll.operators.cleaning import clean_lines
from tillroll.plans.catalogue import JOBS

LINES = 5000
DESCRIPTION_BYTES = 128


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Write invoice lines with incompressible descriptions, with 50 duplicates in the history and 10 in the feed."""
    folder = tmp_path_factory.mktemp("in_place")
    history_df = raw_lines(spark, LINES).union(raw_lines(spark, 50))
    for name, lines_df in (
        ("invoice_lines", history_df),
        ("invoice_feed", raw_lines(spark, 10)),
    ):
        description = F.sha2(
            F.concat_ws(" ", "invoice_no", "stock_code"), DESCRIPTION_BYTES * 4
        )
        lines_df.withColumn("description", description).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("lines_per_task", [500_000, 100])
def test_in_place_cleaning_drops_only_exact_duplicates(spark, lines_per_task):
    # The row hash ignores nulls, so the first two rows collide.
    rows = [
        (1, "a", None, 1.0),
        (1, None, "a", 1.0),
        (2, "a", "b", 0.0),
        (2, "a", "b", -0.0),
        (2, "a", "b", None),
    ]
    rows += [(3, "a", "b", float("nan"))] * 150 + [(None, "a", "b", 1.0)]
    raw_df = spark.createDataFrame(
        rows, "customer_id long, country string, `shop.note` string, unit_price double"
    )
    with configured(spark, {"spark.tillroll.linesPerTask": lines_per_task}):
        cleaned = sorted(
            map(tuple, clean_lines(raw_df, in_place=True).collect()), key=str
        )
    assert cleaned == [
        ("1", "a", None, 1),
        ("1", None, "a", 1),
        *[("2", "a", "b", 0)] * 2,
        ("3", "a", "b", 0),
    ]


def test_csv_export_shuffles_only_duplicate_candidates(spark, shop):
    with configured(spark, LARGE_DATA_CONF), watched(spark) as metrics:
        exported = JOBS["cleaned_csv_export"](spark, shop).collect()
    assert len(exported) == len(set(exported)) == LINES
    assert metrics.shuffled_bytes < LINES * DESCRIPTION_BYTES / 3


def test_clean_transactions_shuffles_only_duplicate_candidates(spark, shop):
    with configured(spark, LARGE_DATA_CONF), watched(spark) as metrics:
        stored = JOBS["clean_transactions"](spark, shop).collect()
    assert len(stored) == len(set(stored)) == LINES
    assert metrics.shuffled_bytes < LINES * DESCRIPTION_BYTES / 3
