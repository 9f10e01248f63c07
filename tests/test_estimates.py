"""Test sketch-based approximate aggregates against exact results."""

import numpy as np
import pytest

from tests.comparing import run_sql, to_pandas
from tillroll.plans import inputs_sql, sales, sales_sql

EXACT_WINDOWS_SQL = f"""
WITH {inputs_sql.LINES}, {sales_sql.daily_series_cte("daily", "lines")}
SELECT daily.ds, coalesce(sum(total_sales), 0)::DOUBLE AS sales, count(DISTINCT customer_id) AS customers
FROM daily LEFT JOIN lines ON lines.ds BETWEEN daily.ds - 29 AND daily.ds GROUP BY 1 ORDER BY 1"""


@pytest.fixture(params=["larger_shop", "awkward_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_approx_kpi_cube_is_close_to_exact(spark, shop):
    keys = ["grain", "country", "invoice_month"]
    approx_pdf = to_pandas(sales.approx_kpi_cube(spark, shop), *keys)
    exact_pdf = (
        run_sql(sales_sql.KPI_CUBE, shop)
        .to_pandas()
        .sort_values(keys, ignore_index=True)
    )
    assert approx_pdf[keys].equals(exact_pdf[keys])
    np.testing.assert_allclose(
        approx_pdf.total_revenue, exact_pdf.total_revenue, rtol=1e-12
    )
    np.testing.assert_allclose(
        approx_pdf.approx_customers, exact_pdf.unique_customers, rtol=0.04
    )
    np.testing.assert_allclose(
        approx_pdf.approx_orders, exact_pdf.total_orders, rtol=0.04
    )


def test_approx_active_customers_are_close_to_exact(spark, shop):
    approx_pdf = to_pandas(sales.approx_active_customers(spark, shop), "ds")
    exact_pdf = run_sql(EXACT_WINDOWS_SQL, shop).to_pandas()
    assert list(approx_pdf.ds) == list(exact_pdf.ds)
    np.testing.assert_allclose(approx_pdf.window_sales, exact_pdf.sales, rtol=1e-12)
    np.testing.assert_allclose(
        approx_pdf.approx_customers, exact_pdf.customers, rtol=0.04
    )
