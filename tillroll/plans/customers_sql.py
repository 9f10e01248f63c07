"""DuckDB SQL equivalents of the customer jobs."""

from tillroll.plans.inputs_sql import CATALOG, LINES, PURCHASES, RFM, SCALED

CUSTOMER_RFM = f"WITH {RFM} SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary FROM rfm"

RFM_SCALED = (
    f"WITH {SCALED} SELECT customer_id, recency_z, frequency_z, monetary_z FROM scaled"
)

RFM_QUINTILE_SCORES = f"""
WITH {RFM}
SELECT *, concat(r_score, f_score, m_score) AS rfm_code FROM (
    SELECT customer_id,
           (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
    FROM rfm
)"""

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {LINES},
months AS (
    SELECT unnest(generate_series(min(invoice_month), max(invoice_month), INTERVAL 1 MONTH))::DATE AS snapshot_month
    FROM lines
),
standings AS (
    SELECT snapshot_month, customer_id, max(invoice_date) AS last_seen, count(DISTINCT invoice_no) AS frequency,
           sum(total_sales) AS spend, max(max(invoice_date)) OVER (PARTITION BY snapshot_month) AS latest
    FROM months JOIN lines ON invoice_month <= snapshot_month GROUP BY snapshot_month, customer_id
)
SELECT snapshot_month, customer_id, (epoch_us(latest + INTERVAL 1 DAY) - epoch_us(last_seen)) // 86400000000 AS recency,
       frequency, spend::DOUBLE AS monetary
FROM standings WHERE spend > 0"""

CUSTOMER_FEATURES = f"""
WITH {RFM}, {CATALOG},
bought AS (SELECT * FROM purchases LEFT JOIN catalog USING (stock_code)),
weekdays AS (
    SELECT customer_id, isodow(ds)::INTEGER AS top_weekday FROM bought WHERE ds IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, top_weekday) = 1
),
favourites AS (
    SELECT customer_id, category AS top_category FROM bought WHERE category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(total_sales) DESC, category) = 1
),
habits AS (
    SELECT customer_id, count(DISTINCT category) AS categories, avg((unit_price < list_price)::INTEGER) AS promo_share
    FROM bought GROUP BY customer_id
)
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
       least(recency // 30, 12)::INTEGER AS recency_bucket,
       top_weekday, top_category, coalesce(categories, 0) AS categories, promo_share
FROM rfm LEFT JOIN weekdays USING (customer_id) LEFT JOIN favourites USING (customer_id)
LEFT JOIN habits USING (customer_id)"""

COHORT_RETENTION = f"""
WITH {PURCHASES},
active AS (
    SELECT DISTINCT customer_id, min(invoice_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, invoice_month) AS months_since
    FROM purchases WHERE ds IS NOT NULL
),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(invoice_month) FROM purchases))))
           AS months_since
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY cohort_month)
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size, count(customer_id) AS active_customers,
       count(customer_id) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_month, months_since) GROUP BY cohort_month, grid.months_since, cohort_size"""

CUSTOMER_LIFETIME_VALUES = (
    f"WITH {RFM} SELECT customer_id, monetary::DOUBLE AS clv FROM rfm"
)

CLV_SUMMARY = f"""
SELECT count(*) AS customers, avg(clv) AS mean_clv, stddev_samp(clv) AS std_clv, min(clv) AS min_clv,
       quantile_cont(clv, 0.25) AS q1_clv, quantile_cont(clv, 0.5) AS median_clv, quantile_cont(clv, 0.75) AS q3_clv,
       max(clv) AS max_clv
FROM ({CUSTOMER_LIFETIME_VALUES})"""

TOP_CUSTOMERS = f"""
WITH {RFM}
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id)::INTEGER AS place, monetary::DOUBLE AS clv
FROM rfm QUALIFY place <= 10"""

CUSTOMER_VALUE_RANKING = f"""
WITH {RFM}
SELECT customer_id, monetary::DOUBLE AS clv, row_number() OVER best_first AS place,
       (sum(monetary) OVER best_first)::DOUBLE AS running_clv,
       running_clv / (sum(monetary) OVER ())::DOUBLE AS running_share
FROM rfm WINDOW best_first AS (ORDER BY monetary DESC, customer_id)"""
