"""DuckDB reference queries that fully recompute the incremental jobs' expected results."""

from tillroll.plans.inputs_sql import (
    COMBINED_LINES,
    LINES,
    RFM,
    OUTPUT_LINE_COLUMNS,
    rfm_cte,
)
from tillroll.plans.sales_sql import daily_series_cte

CLEANED_TABLE_MERGE = f"""
WITH {COMBINED_LINES} SELECT {OUTPUT_LINE_COLUMNS}, total_sales::DOUBLE AS total_sales, first_batch FROM combined"""

RFM_UPSERT = f"""
WITH {RFM}, {COMBINED_LINES}, {rfm_cte("rfm_after", "combined")}
SELECT customer_id, a.recency, a.frequency, a.monetary::DOUBLE AS monetary,
       CASE WHEN b.frequency IS NULL THEN 'new'
            WHEN a.frequency = b.frequency AND a.monetary = b.monetary AND a.last_seen IS NOT DISTINCT FROM b.last_seen
            THEN 'same' ELSE 'updated' END AS change_kind
FROM rfm_after a LEFT JOIN rfm b USING (customer_id)"""

DAILY_SALES_RESTATEMENT = f"""
WITH {LINES}, {COMBINED_LINES}, {daily_series_cte("daily_before", "lines")}, {daily_series_cte("daily_after", "combined")}
SELECT ds, b.y::DOUBLE AS old_y, a.y::DOUBLE AS new_y, a.line_count - coalesce(b.line_count, 0) AS added_lines
FROM daily_after a LEFT JOIN daily_before b USING (ds) WHERE b.y IS NULL OR a.line_count > b.line_count"""
