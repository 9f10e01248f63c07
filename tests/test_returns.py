"""Test LIFO matching of returns to purchases against hand-computed results and a per-unit reference implementation."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from unittest import mock

import pytest

from tests.comparing import LARGE_DATA_CONF, assert_same_rows, configured
from tests.shops import create_cleaned_df, make_line, write_tables
from tests.watching import watched
from tillroll.functions.amounts import as_doubles
from tillroll.operators import returns
from tillroll.operators.returns import match_returns
from tillroll.plans.products import product_returns, return_matching
from tillroll.sources.tables import OutputFolder, create_small_dataframe

DAYS = [datetime(2024, 1, 1) + timedelta(day) for day in range(200)]


def test_returns_match_purchases_in_lifo_order(spark, tmp_path):
    lines = [
        *[make_line("1", quantity=5, at=DAYS[1], price=2.5)] * 2,
        make_line("X2", quantity=1, at=DAYS[2], price=2.5),
        make_line("X2", "Other name", quantity=2, at=DAYS[2], price=2.5, code="Mug"),
        make_line("C3", quantity=-4, at=DAYS[2], price=2.5),
        make_line("C4", quantity=-6, at=DAYS[3], price=2.5),
        make_line("5", quantity=7, at=DAYS[4], price=2.5),
        make_line("C6", quantity=-1, at=DAYS[5], price=3.0),
        make_line("7", quantity=9, at=None, price=3.0),
        make_line(None, quantity=-1, at=None, price=2.5),
        make_line("C8", quantity=-1, at=DAYS[5], price=0.0),
    ]
    matches_df = return_matching(
        spark, write_tables(tmp_path, invoice_lines=lines), str(tmp_path)
    )
    expected = [
        (2.5, "C3", DAYS[2], "X2", DAYS[2], 3.0, 7.5),
        (2.5, "C3", DAYS[2], "1", DAYS[1], 1.0, 2.5),
        (2.5, "C4", DAYS[3], "1", DAYS[1], 4.0, 10.0),
        (2.5, "C4", DAYS[3], None, None, 2.0, 5.0),
        (3.0, "C6", DAYS[5], None, None, 1.0, 3.0),
        (2.5, "nan", None, None, None, 1.0, 2.5),
    ]
    assert_same_rows(matches_df, [("1", "Mug", *row) for row in expected])
    net_purchases_df = as_doubles(
        OutputFolder(spark, str(tmp_path)).read("kept_purchases")
    )["purchase_no", "units", "units_left"]
    assert_same_rows(
        net_purchases_df,
        [("1", 5.0, 0.0), ("X2", 3.0, 0.0), ("5", 7.0, 7.0), ("7", 9.0, 9.0)],
    )


def test_lots_spanning_range_partitions_match_reference(spark):
    rng = random.Random(0)
    # Long purchase-heavy and return-heavy periods alternate, so some returns match much older purchases or none at all.
    events = [
        (
            DAYS[day],
            rng.random() < (0.85 if day % 70 > 30 else 0.15),
            f"{i:04d}",
            rng.choice([0, 0, 1, i % 50]),
        )
        for i, day in enumerate(rng.choices(range(200), k=1500))
    ]
    lines = []
    purchase_stacks = defaultdict(list)
    expected_matches = Counter()
    for day, is_return, invoice, customer in sorted(events):
        units = rng.randint(1, 9)
        lines.append(
            make_line(
                invoice,
                quantity=-units if is_return else units,
                at=day,
                customer=customer,
            )
        )
        if is_return:
            expected_matches.update(
                (
                    invoice,
                    (
                        purchase_stacks[customer].pop()
                        if purchase_stacks[customer]
                        else None
                    ),
                )
                for _ in range(units)
            )
        else:
            purchase_stacks[customer] += [invoice] * units
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "24"}):
        matches_df, net_purchases_df = match_returns(create_cleaned_df(spark, lines))
        assert_same_rows(
            matches_df["return_no", "purchase_no", "units"],
            [(*pair, n) for pair, n in expected_matches.items()],
        )
        remaining_units = dict(
            net_purchases_df.filter("units_left > 0")[
                "purchase_no", "units_left"
            ].collect()
        )
    assert remaining_units == Counter(
        invoice for stack in purchase_stacks.values() for invoice in stack
    )


def test_return_matching_totals_reconcile_with_product_returns(spark, awkward_shop):
    totals_df = (
        return_matching(spark, awkward_shop).groupBy().sum("units", "returned_sales")
    )
    assert_same_rows(
        totals_df,
        product_returns(spark, awkward_shop)
        .groupBy()
        .sum("returned_units", "returned_sales"),
    )


def test_unreturned_purchases_are_read_at_most_three_times(spark):
    # Each customer makes one purchase, and the first customer returns one unit.
    lines_df = spark.range(20_001).selectExpr(
        "string(id % 20000) AS customer_id",
        "'Mug' AS stock_code",
        "2.5 AS unit_price",
        "string(id) AS invoice_no",
        "timestamp_ntz'2024-01-01' AS invoice_date",
        "if(id < 20000, 2, -1) AS quantity",
    )
    with watched(spark) as metrics:
        net_purchases_df = match_returns(lines_df).kept_purchases
        assert_same_rows(
            as_doubles(net_purchases_df).groupBy("units_left").count(),
            [(1.0, 1), (2.0, 19_999)],
        )
    # Generating the input counts as one additional read.
    assert sum(metrics.read) < 4.1 * 20_000


@pytest.mark.parametrize("sifted_lots", [0, 100])
def test_null_blank_and_duplicate_lines_with_and_without_materializing_filtered_purchases(
    spark, sifted_lots
):
    # Synthetic, uncleaned lines. A line with a null stock code belongs to no lot, so it never matches.
    rows = [
        *[("1", "", 2.0, None, DAYS[0], 2)] * 2,
        ("1", "", 2.0, "2", None, 5),
        ("1", "", 2.0, "C3", DAYS[1], -3),
        ("1", None, 2.0, "4", DAYS[0], 6),
        ("1", None, 2.0, "C5", DAYS[1], -1),
        ("2", "Mug", 2.0, "6", DAYS[0], 7),
        ("2", "Mug", 2.0, "C7", None, -1),
        ("2", "Mug", None, "C8", DAYS[1], -1),
        ("2", "Mug", 2.0, "9", DAYS[1], None),
    ]
    lot_key_schema = "customer_id string, stock_code string, unit_price double"
    lines_df = create_small_dataframe(
        spark,
        rows,
        f"{lot_key_schema}, invoice_no string, invoice_date timestamp_ntz, quantity long",
    )
    with mock.patch.object(returns, "_SIFTED_LOTS", sifted_lots):
        matches_df, net_purchases_df = map(as_doubles, match_returns(lines_df))
    assert_same_rows(
        matches_df["return_no", "purchase_date", "units"],
        [("C3", DAYS[0], 3.0), ("C7", None, 1.0)],
    )
    assert_same_rows(
        net_purchases_df["purchase_no", "units_left"],
        [(None, 1.0), ("2", 5.0), ("4", 6.0), ("6", 7.0)],
    )
