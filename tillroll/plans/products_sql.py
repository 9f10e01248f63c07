"""DuckDB SQL equivalents of the product jobs."""

from tillroll.plans.inputs_sql import CATALOG, LINES, NAMED, PURCHASES

_PAIRS = """
items AS (SELECT DISTINCT invoice_no, description FROM purchases WHERE invoice_no <> 'nan'),
pairs AS (
    SELECT a.description AS product_a, b.description AS product_b, count(*) AS shared_baskets
    FROM items a JOIN items b USING (invoice_no) WHERE a.description < b.description GROUP BY 1, 2 HAVING count(*) >= 5
)"""

PRICE_POINTS = f"""
WITH {PURCHASES}
SELECT description, unit_price::DOUBLE AS unit_price, sum(quantity)::DOUBLE AS quantity FROM purchases GROUP BY 1, 2"""

PRICE_ELASTICITY = f"""
SELECT description, count(*) AS prices, sum(quantity) AS units,
       CASE WHEN count(*) > 1 THEN round(regr_slope(ln(quantity), ln(unit_price)), 6) + 0.0 END AS elasticity,
       CASE WHEN elasticity < -1 THEN 'elastic' WHEN elasticity >= -1 THEN 'inelastic' END AS demand_class,
       CASE demand_class WHEN 'elastic' THEN 'discount' WHEN 'inelastic' THEN 'premium' END AS advice
FROM ({PRICE_POINTS}) GROUP BY description"""

CATEGORY_ELASTICITY = f"""
WITH {PURCHASES},
points AS (
    SELECT stock_code, ln(unit_price) AS x, ln(sum(quantity)) AS y FROM purchases GROUP BY stock_code, unit_price
),
centred AS (
    SELECT stock_code, x - avg(x) OVER product AS x, y - avg(y) OVER product AS y
    FROM points WINDOW product AS (PARTITION BY stock_code) QUALIFY count(*) OVER product > 1
)
SELECT category, count(DISTINCT stock_code) AS products, count(*) AS prices,
       round(sum(x * y) / sum(x * x), 6) AS elasticity,
       CASE WHEN elasticity < -1 THEN 'elastic' ELSE 'inelastic' END AS demand_class
FROM centred JOIN product_catalog USING (stock_code) WHERE category IS NOT NULL GROUP BY category"""

PROMOTION_LIFT = f"""
WITH {PURCHASES}, {CATALOG}
SELECT stock_code, coalesce(sum(quantity) FILTER (unit_price < list_price), 0)::DOUBLE AS promo_units,
       coalesce(sum(quantity) FILTER (unit_price >= list_price), 0)::DOUBLE AS regular_units,
       count(DISTINCT ds) FILTER (unit_price < list_price) AS promo_days,
       count(DISTINCT ds) FILTER (unit_price >= list_price) AS regular_days,
       (promo_units / nullif(promo_days, 0)) / (regular_units / nullif(regular_days, 0)) AS lift
FROM purchases JOIN catalog USING (stock_code) WHERE ds IS NOT NULL AND list_price IS NOT NULL GROUP BY stock_code"""

PRODUCT_RETURNS = f"""
WITH {LINES}
SELECT description, coalesce(sum(quantity) FILTER (quantity > 0 AND unit_price > 0), 0)::DOUBLE AS sold_units,
       coalesce(sum(total_sales) FILTER (quantity > 0 AND unit_price > 0), 0)::DOUBLE AS gross_sales,
       coalesce(-sum(quantity) FILTER (quantity < 0 AND unit_price > 0), 0)::DOUBLE AS returned_units,
       coalesce(-sum(total_sales) FILTER (quantity < 0 AND unit_price > 0), 0)::DOUBLE AS returned_sales,
       sum(total_sales)::DOUBLE AS net_sales, returned_units / nullif(sold_units, 0) AS return_rate
FROM lines GROUP BY description"""

PEAK_SEASON_PRODUCTS = f"""
WITH {PURCHASES},
span AS (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS ds FROM purchases),
products AS (
    SELECT description, (sum(quantity) FILTER (month(ds) = 11))::DOUBLE AS november_units,
           coalesce(sum(quantity) FILTER (month(ds) <> 11), 0)::DOUBLE AS other_units,
           (SELECT count(*) FROM span WHERE month(ds) = 11) AS november_days,
           (SELECT count(*) FROM span WHERE month(ds) <> 11) AS other_days
    FROM purchases GROUP BY description
)
SELECT description, november_units, other_units, november_units / november_days AS november_daily,
       november_daily / (nullif(other_units, 0) / other_days) AS uplift
FROM products WHERE november_units IS NOT NULL"""

CROSS_SELL_PAIRS = f"""
WITH {PURCHASES}, {_PAIRS}, counts AS (SELECT description, count(*) AS baskets FROM items GROUP BY description)
SELECT pairs.*, a.baskets AS baskets_a, b.baskets AS baskets_b,
       shared_baskets * (SELECT count(DISTINCT invoice_no) FROM items) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN counts a ON a.description = product_a JOIN counts b ON b.description = product_b"""

CROSS_SELL_OFFERS = f"""
WITH {NAMED}, {_PAIRS},
partners AS (
    FROM (SELECT product_a AS product, product_b AS partner, shared_baskets FROM pairs
          UNION ALL SELECT product_b, product_a, shared_baskets FROM pairs)
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY shared_baskets DESC, partner) <= 10
),
owned AS (
    SELECT DISTINCT customer_id, description AS product FROM purchases JOIN named USING (customer_id)
    WHERE segment_name = 'Loyal Customers'
),
candidates AS (
    SELECT customer_id, partner, sum(shared_baskets)::BIGINT AS score FROM owned o JOIN partners USING (product)
    WHERE NOT EXISTS (FROM owned WHERE owned.customer_id = o.customer_id AND owned.product = partner) GROUP BY 1, 2
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, partner)::INTEGER AS place,
       partner AS description, score
FROM candidates QUALIFY place <= 3"""
