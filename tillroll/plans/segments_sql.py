"""DuckDB reference queries for the jobs on labelled segments."""

from tillroll.plans.inputs_sql import ASSIGNED, LABELLED, NAMED


def _rounded_mean_sql(measure: str) -> str:
    scaled_sum = f"sum((({measure})::DECIMAL(28, 8) * 100000000)::HUGEINT)"
    divisor = "(count(*)::HUGEINT * 1000000)"
    rounds_up = (
        f"2 * ({scaled_sum} % {divisor}) + {scaled_sum} // {divisor} % 2 > {divisor}"
    )
    return (
        f"({scaled_sum} // {divisor} + ({rounds_up})::INTEGER) / 100 AS mean_{measure}"
    )


SEGMENT_PROFILES = f"""
WITH {LABELLED}
SELECT segment_no, count(*) AS customers,
       {_rounded_mean_sql("recency")}, {_rounded_mean_sql("frequency")}, {_rounded_mean_sql("monetary")}
FROM labelled GROUP BY segment_no"""

NAMED_SEGMENTS = f"""
WITH {NAMED}
SELECT customer_id, segment_no, segment_score, segment_name,
       CASE segment_name WHEN 'Champions' THEN 'Retain & Reward' WHEN 'At Risk' THEN 'Re-activate'
            ELSE 'Upsell & Cross-sell' END AS advice
FROM named"""

AT_RISK_CUSTOMERS = f"""
WITH {NAMED}
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary, last_seen,
       row_number() OVER (ORDER BY named.monetary DESC, customer_id) AS place
FROM named WHERE segment_name = 'At Risk'"""

SEGMENT_MONTHLY_SALES = f"""
WITH {NAMED}
SELECT coalesce(segment_name, 'Unsegmented') AS segment_name, invoice_month, sum(total_sales)::DOUBLE AS total_sales,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT invoice_no) AS total_orders
FROM lines LEFT JOIN named USING (customer_id) WHERE ds IS NOT NULL GROUP BY 1, 2"""

SEGMENT_MIGRATION = f"""
WITH {ASSIGNED}
SELECT coalesce(b.segment_no::VARCHAR, 'none') AS from_segment, coalesce(a.segment_no::VARCHAR, 'none') AS to_segment,
       count(*) AS customers
FROM assigned_before b FULL JOIN assigned_after a USING (customer_id) WHERE EXISTS (FROM centres) GROUP BY 1, 2"""
