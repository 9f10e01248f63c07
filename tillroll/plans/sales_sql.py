"""DuckDB reference queries for the revenue reports."""

from tillroll.plans.inputs_sql import LINES

KPI_SELECT = """
SELECT coalesce(sum(total_sales), 0)::DOUBLE AS total_revenue, count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT invoice_no) AS total_orders, min(ds) AS first_date, max(ds) AS last_date
FROM lines"""


def daily_series_cte(name: str, source_table: str) -> str:
    """Build a CTE called ``name`` with daily revenue and cleaned line counts, filling missing days with 0."""
    return f"""
{name} AS (
    SELECT ds, coalesce(sum(total_sales), 0) AS y, count(total_sales) AS line_count
    FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM {source_table})
    LEFT JOIN {source_table} USING (ds) GROUP BY ds
)"""


def _top_ten_sql(key: str) -> str:
    return f"""
WITH {LINES}
SELECT {key}, row_number() OVER (ORDER BY sum(total_sales) DESC, {key})::INTEGER AS place,
       sum(total_sales)::DOUBLE AS total_sales
FROM lines WHERE {key} IS NOT NULL GROUP BY {key} QUALIFY place <= 10"""


SALES_KPIS = f"WITH {LINES} {KPI_SELECT}"

MONTHLY_SALES = f"""
WITH {LINES}
SELECT invoice_month, sum(total_sales)::DOUBLE AS total_sales FROM lines WHERE ds IS NOT NULL GROUP BY invoice_month"""

DAILY_SALES = f"WITH {LINES}, {daily_series_cte('daily', 'lines')} SELECT ds, y::DOUBLE AS y FROM daily"

TOP_COUNTRIES = _top_ten_sql("country")

TOP_PRODUCTS = _top_ten_sql("description")

TOP_PRODUCTS_BY_COUNTRY = f"""
WITH {LINES},
totals AS (SELECT country, description, sum(total_sales) AS sales FROM lines WHERE country IS NOT NULL GROUP BY ALL)
SELECT country, description, row_number() OVER (market ORDER BY sales DESC, description)::INTEGER AS place,
       sales::DOUBLE AS total_sales,
       CASE WHEN sum(sales) OVER market > 0 THEN sales::DOUBLE / (sum(sales) OVER market)::DOUBLE END AS country_share
FROM totals WINDOW market AS (PARTITION BY country) QUALIFY place <= 10"""

SEASONAL_PEAKS = f"""
WITH {LINES},
months AS (
    SELECT month(ds)::INTEGER AS month_of_year, count(DISTINCT invoice_month) AS years_seen, sum(total_sales) AS sales
    FROM lines WHERE ds IS NOT NULL GROUP BY ALL
)
SELECT month_of_year, years_seen, sales::DOUBLE / years_seen AS avg_sales,
       (SELECT 1 + count(*) FROM months b WHERE b.sales * a.years_seen > a.sales * b.years_seen)::INTEGER AS place
FROM months a"""

MARKET_GROWTH = f"""
WITH {LINES},
monthly AS (
    SELECT country, invoice_month, sum(total_sales) AS sales FROM lines
    WHERE country IS NOT NULL AND ds IS NOT NULL GROUP BY ALL
)
SELECT a.country, a.invoice_month, a.sales::DOUBLE AS total_sales, m.sales::DOUBLE AS previous_month_sales,
       y.sales::DOUBLE AS previous_year_sales,
       CASE WHEN y.sales > 0 THEN (a.sales - y.sales)::DOUBLE / y.sales::DOUBLE END AS yearly_growth
FROM monthly a
LEFT JOIN monthly m ON m.country = a.country AND m.invoice_month = a.invoice_month - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.country = a.country AND y.invoice_month = a.invoice_month - INTERVAL 12 MONTH"""

WEEKDAY_HOUR_SALES = f"""
WITH {LINES},
slots AS (SELECT (slot // 24 + 1)::INTEGER AS weekday_no, (slot % 24)::INTEGER AS hour_no FROM range(168) t(slot))
SELECT weekday_no, hour_no, count(total_sales) AS line_count, count(DISTINCT invoice_no) AS total_orders,
       coalesce(sum(total_sales), 0)::DOUBLE AS total_sales
FROM slots LEFT JOIN lines ON isodow(ds) = weekday_no AND hour(invoice_date) = hour_no GROUP BY weekday_no, hour_no"""

KPI_CUBE = f"""
WITH {LINES}
SELECT ['country_month', 'country', 'month', 'total'][grouping(country, invoice_month) + 1] AS grain,
       country, invoice_month, coalesce(sum(total_sales), 0)::DOUBLE AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS total_orders
FROM lines GROUP BY CUBE (country, invoice_month)
HAVING (grouping(country) = 1 OR country IS NOT NULL) AND (grouping(invoice_month) = 1 OR invoice_month IS NOT NULL)"""
