"""DuckDB common table expressions (CTEs) for the inputs shared across jobs."""

LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

# Cleaned line columns, cast to the types that jobs return.
OUTPUT_LINE_COLUMNS = """
invoice_no, stock_code, description, quantity::DOUBLE AS quantity, invoice_date, unit_price::DOUBLE AS unit_price,
customer_id, country"""


def cleaned_lines_cte(name: str, source: str) -> str:
    """Build a CTE called ``name`` that cleans the lines of a typed source with a ``batch_no`` column."""
    return f"""
{name} AS (
    SELECT *, quantity::DECIMAL(19, 4) * unit_price::DECIMAL(19, 4) AS total_sales,
           invoice_date::DATE AS ds, date_trunc('month', invoice_date)::DATE AS invoice_month
    FROM (
        SELECT coalesce(invoice_no, 'nan') AS invoice_no, coalesce(stock_code, 'nan') AS stock_code, description,
               coalesce(try_cast(quantity::VARCHAR AS DECIMAL(18, 4)), 0) AS quantity, invoice_date,
               coalesce(try_cast(unit_price::VARCHAR AS DECIMAL(18, 4)), 0) AS unit_price,
               customer_id::VARCHAR AS customer_id, country, first_batch
        FROM (
            SELECT {LINE_COLUMNS}, CASE WHEN count(batch_no) = count(*) THEN min(batch_no) END AS first_batch
            FROM (SELECT * REPLACE (coalesce(description, 'Unknown Description') AS description) FROM {source})
            WHERE customer_id IS NOT NULL
            GROUP BY {LINE_COLUMNS}
        )
    )
)"""


def rfm_cte(name: str, lines_table: str) -> str:
    """Build a CTE called ``name`` that computes the RFM table from cleaned lines."""
    return f"""
{name} AS (
    SELECT customer_id,
           coalesce((epoch_us((SELECT max(invoice_date) + INTERVAL 1 DAY FROM {lines_table})) - epoch_us(max(invoice_date)))
                    // 86400000000, 0) AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(total_sales) AS monetary, max(invoice_date) AS last_seen
    FROM {lines_table} GROUP BY customer_id HAVING sum(total_sales) > 0
)"""


def scaled_features_cte(name: str, rfm_table: str) -> str:
    """Build a CTE called ``name`` that adds scaled features to ``rfm_table``, using statistics from the ``rfm`` CTE."""
    features = ", ".join(
        f"""coalesce((ln(1 + {measure}::DOUBLE) - (SELECT avg(ln(1 + {measure}::DOUBLE)) FROM rfm))
            / (SELECT stddev_pop(ln(1 + {measure}::DOUBLE)) FROM rfm HAVING count(DISTINCT {measure}) > 1), 0)
            AS {measure}_z"""
        for measure in ("recency", "frequency", "monetary")
    )
    return f"{name} AS (SELECT *, {features} FROM {rfm_table})"


LINES = cleaned_lines_cte(
    "lines", "(SELECT *, NULL::INTEGER AS batch_no FROM invoice_lines)"
)
COMBINED_LINES = cleaned_lines_cte(
    "combined",
    "(SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM invoice_feed)",
)
FEED_LINES = cleaned_lines_cte("lines", "invoice_feed")
PURCHASES = (
    f"{LINES}, purchases AS (SELECT * FROM lines WHERE quantity > 0 AND unit_price > 0)"
)
RFM = f"{PURCHASES}, {rfm_cte('rfm', 'lines')}"
SCALED = f"{RFM}, {scaled_features_cte('scaled', 'rfm')}"

LABELLED = f"""{SCALED},
labelled AS (
    SELECT scaled.*, segment_no FROM scaled JOIN segment_labels l ON l.customer_id::VARCHAR = scaled.customer_id
    WHERE segment_no IS NOT NULL
)"""

NAMED = f"""{LABELLED},
scores AS (SELECT segment_no, avg(frequency_z + monetary_z - recency_z) AS segment_score FROM labelled GROUP BY ALL),
names AS (
    SELECT *, CASE row_number() OVER (ORDER BY segment_score DESC, segment_no)
              WHEN 1 THEN 'Champions' WHEN count(*) OVER () THEN 'At Risk' ELSE 'Loyal Customers' END AS segment_name
    FROM scores
),
named AS (SELECT * FROM labelled JOIN names USING (segment_no))"""

CATALOG = """
catalog AS (
    SELECT stock_code, category, try_cast(list_price::VARCHAR AS DECIMAL(38, 4)) AS list_price FROM product_catalog
)"""


def _nearest_segment_cte(name: str, scaled_table: str) -> str:
    return f"""
{name} AS (
    SELECT *, (SELECT segment_no FROM centres c
               ORDER BY (s.recency_z - c.r) ** 2 + (s.frequency_z - c.f) ** 2 + (s.monetary_z - c.m) ** 2, segment_no
               LIMIT 1) AS segment_no
    FROM {scaled_table} s
)"""


# Assign each customer to the nearest fixed centroid, before and after applying the invoice feed.
ASSIGNED = f"""{LABELLED}, {COMBINED_LINES}, {rfm_cte("rfm_after", "combined")},
{scaled_features_cte("scaled_after", "rfm_after")},
centres AS (
    SELECT segment_no, avg(recency_z) AS r, avg(frequency_z) AS f, avg(monetary_z) AS m FROM labelled GROUP BY ALL
),
{_nearest_segment_cte("assigned_before", "scaled")}, {_nearest_segment_cte("assigned_after", "scaled_after")}"""
