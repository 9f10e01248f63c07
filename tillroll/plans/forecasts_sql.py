"""DuckDB SQL equivalent of the forecast calendar job."""

from tillroll.plans.inputs_sql import LINES

FORECAST_CALENDAR = f"""
WITH {LINES},
observed AS (SELECT country, ds, sum(total_sales) AS sales FROM lines WHERE ds IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT country, unnest(generate_series(first_day, (SELECT max(ds) + 30 FROM lines), INTERVAL 1 DAY))::DATE AS ds
    FROM (SELECT country, min(ds) AS first_day FROM observed WHERE country IS NOT NULL GROUP BY country)
)
SELECT country, ds, ds > (SELECT max(ds) FROM lines) AS is_future,
       CASE WHEN ds <= (SELECT max(ds) FROM lines) THEN coalesce(sales, 0)::DOUBLE END AS y
FROM calendar LEFT JOIN observed USING (country, ds)"""
