"""DuckDB reference queries that compute the streaming jobs' expected results in a single batch."""

from tillroll.plans.inputs_sql import ASSIGNED, FEED_LINES, OUTPUT_LINE_COLUMNS
from tillroll.plans.sales_sql import KPI_SELECT

STREAM_CLEAN_TRANSACTIONS = f"WITH {FEED_LINES} SELECT {OUTPUT_LINE_COLUMNS}, total_sales::DOUBLE AS total_sales FROM lines"

STREAM_SALES_KPIS = f"WITH {FEED_LINES} {KPI_SELECT}"

STREAM_DAILY_SALES = f"""
WITH {FEED_LINES}
SELECT ds, count(*) AS line_count, sum(total_sales)::DOUBLE AS y FROM lines WHERE ds IS NOT NULL GROUP BY ds"""

STREAM_TOP_PRODUCTS = f"""
WITH {FEED_LINES}
SELECT invoice_month, description,
       row_number() OVER (PARTITION BY invoice_month ORDER BY sum(total_sales) DESC, description)::INTEGER AS place,
       sum(total_sales)::DOUBLE AS total_sales
FROM lines WHERE ds IS NOT NULL GROUP BY invoice_month, description QUALIFY place <= 10"""

STREAM_SEGMENT_ASSIGNMENT = f"""
WITH {ASSIGNED}
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, segment_no FROM assigned_after
WHERE customer_id IN (SELECT customer_id::VARCHAR FROM invoice_feed)"""
