WITH b AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM clean_pharma_sales),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       CAST(date_trunc('month', date) AS DATE) AS month_start, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       last_day(date) = date AS is_month_end
FROM d
