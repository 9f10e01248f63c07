"""DuckDB SQL equivalents of the cleaning jobs."""

from tillroll.plans.inputs_sql import LINES, OUTPUT_LINE_COLUMNS


def _parse_number_sql(column: str, decimal_type: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND abs(try_cast({column} AS DOUBLE)) < 1e14 THEN try_cast(trim({column}, ' ') AS {decimal_type}) END"""


_TEXT_LINES = f"""
parsed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(invoice_date, ' *[0-9]{{4}}(-[0-9]{{2}}){{2}}([ T][0-9]{{2}}(:[0-9]{{2}}){{2}})? *')
               OR regexp_full_match(invoice_date, ' *([0-9]{{1,2}}/){{2}}[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}} *')
             THEN try_strptime(trim(invoice_date),
                               ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M'])
        END AS invoice_date,
        coalesce(description, 'Unknown Description') AS description,
        coalesce(trunc({_parse_number_sql("customer_id", "DECIMAL(38, 24)")})::BIGINT::VARCHAR, customer_id) AS customer_id
    ),
    {_parse_number_sql("quantity", "DECIMAL(19, 4)")} AS units, {_parse_number_sql("unit_price", "DECIMAL(19, 4)")} AS price
    FROM invoice_text
),
kept AS (SELECT DISTINCT * FROM parsed WHERE customer_id IS NOT NULL)"""

CLEAN_TRANSACTIONS = f"WITH {LINES} SELECT {OUTPUT_LINE_COLUMNS}, total_sales::DOUBLE AS total_sales FROM lines"

CLEAN_TEXT_TRANSACTIONS = f"""
WITH {_TEXT_LINES}
SELECT coalesce(invoice_no, 'nan') AS invoice_no, coalesce(stock_code, 'nan') AS stock_code, description,
       coalesce(units, 0)::DOUBLE AS quantity, invoice_date, coalesce(price, 0)::DOUBLE AS unit_price,
       customer_id, country, order_note, coalesce(units * price, 0)::DOUBLE AS total_sales
FROM kept"""

CLEANING_AUDIT = f"""
WITH {_TEXT_LINES}
SELECT (SELECT count(*) FROM parsed) AS raw_rows,
       (SELECT count(*) FROM parsed WHERE customer_id IS NULL) AS anonymous_rows,
       (SELECT count(customer_id) FROM parsed) - count(*) AS repeated_rows,
       count(*) AS kept_rows,
       count(*) - count(invoice_date) AS undated_rows,
       count(*) - count(invoice_no) AS unnumbered_rows,
       count(*) - count(units) AS bad_quantities,
       count(*) - count(price) AS bad_prices,
       (SELECT coalesce(sum(units * price), 0)::DOUBLE FROM parsed WHERE customer_id IS NULL) AS anonymous_sales
FROM kept"""

CLEANED_CSV_EXPORT = f"""
WITH {LINES}
SELECT nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code,
       nullif(description, '') AS description, quantity::DOUBLE AS quantity,
       date_trunc('second', invoice_date) AS invoice_date, unit_price::DOUBLE AS unit_price, customer_id,
       nullif(country, '') AS country, total_sales::DOUBLE AS total_sales
FROM lines"""
