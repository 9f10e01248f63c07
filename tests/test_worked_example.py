"""Tests on twelve synthetic invoice lines with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.comparing import assert_same_rows
from tests.shops import create_df
from tillroll.functions.amounts import as_doubles
from tillroll.operators import customer_value, sales
from tillroll.operators.cleaning import audit_cleaning, clean_lines
from tillroll.operators.rfm import compute_rfm
from tillroll.workspace import checkpoint

RAW_CSV = """\
1001,A1,Mug,2,2024-01-30 18:00:00,5.00,1.0,France
1001,A1,Mug,2,2024-01-30 18:00:00,5.00,1,France
1001,B2,,1,2024-01-30 18:00:00,20.00,1,France
C1002,A1,Mug,-1,2024-01-31 18:00:00,5.00,1,France
1003,A1,Mug,10,2024-03-02 09:00:00,4.00,2,Spain
1003,C3,Lamp,abc,2024-03-02 09:00:00,30.00,2,Spain
1003,C3,Lamp,0,2024-03-02 09:00:00,30.00,2,Spain
1004,C3,Lamp,5,2024-03-09 12:00:00,30.00,,Spain
C1005,C3,Lamp,-1,2024-01-31 10:00:00,30.00,3,Italy
1006,C3,Lamp,2,not a date,30.00,4,
,A1,Mug,3,2024-03-01 10:00:00,5.00,5,Italy
1007,A1,Mug,1,2024-03-01 10:00:00,,6,Italy"""


@pytest.fixture(scope="module")
def raw(spark):
    return create_df(
        spark,
        "invoice_text",
        [
            (*(cell or None for cell in row.split(",")), None)
            for row in RAW_CSV.splitlines()
        ],
    )


@pytest.fixture(scope="module")
def lines(raw):
    return checkpoint(clean_lines(raw))


def test_cleaning_drops_one_duplicate_and_one_line_without_customer_id(raw, lines):
    assert lines.count() == 10
    assert_same_rows(
        as_doubles(audit_cleaning(raw)), [(12, 1, 1, 10, 1, 1, 1, 1, 150.0)]
    )


def test_kpis_include_credit_notes_and_null_invoice_number(lines):
    assert_same_rows(
        as_doubles(sales.headline_figures(lines)),
        [(110.0, 6, 7, date(2024, 1, 30), date(2024, 3, 2))],
    )


def test_monthly_revenue_omits_months_without_sales(lines):
    assert_same_rows(
        as_doubles(sales.monthly_revenue(lines)),
        [(date(2024, 1, 1), -5.0), (date(2024, 3, 1), 55.0)],
    )


def test_daily_revenue_fills_missing_days_with_zero(lines):
    revenue = [30.0, -35.0, *[0.0] * 29, 15.0, 40.0]
    expected = [
        (date(2024, 1, 30) + timedelta(days), y) for days, y in enumerate(revenue)
    ]
    assert_same_rows(as_doubles(sales.compute_daily_revenue(lines)), expected)


def test_rankings_exclude_null_country_but_include_unknown_product(lines):
    countries_df, products_df = (
        as_doubles(sales.get_top_by_revenue(lines, key))
        for key in ("country", "description")
    )
    assert_same_rows(
        countries_df, [("Spain", 1, 40.0), ("France", 2, 25.0), ("Italy", 3, -15.0)]
    )
    assert_same_rows(
        products_df,
        [("Mug", 1, 60.0), ("Lamp", 2, 30.0), ("Unknown Description", 3, 20.0)],
    )


def test_recency_counts_whole_days_and_is_zero_for_null_dates(lines):
    expected = [
        ("1", 31, 2, 25.0),
        ("2", 1, 1, 40.0),
        ("4", 0, 1, 60.0),
        ("5", 1, 1, 15.0),
    ]
    assert_same_rows(as_doubles(compute_rfm(lines).drop("last_seen")), expected)


def test_quartiles_are_interpolated(lines):
    summary_df = customer_value.summarise_clv(
        customer_value.compute_lifetime_values(lines)
    )
    assert_same_rows(
        summary_df, [(4, 35.0, (1150 / 3) ** 0.5, 15.0, 22.5, 32.5, 45.0, 60.0)]
    )
