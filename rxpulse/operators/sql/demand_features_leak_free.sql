WITH m AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS year_month, drug_name, territory_id,
           CAST(COALESCE(sum(units_sold), 0) AS BIGINT) AS units_sold, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
           count(revenue) AS n_transactions, avg(unit_price) AS avg_unit_price
    FROM clean_pharma_sales WHERE drug_name IS NOT NULL AND territory_id IS NOT NULL GROUP BY 1, 2, 3
),
d AS (SELECT drug_name, CAST(row_number() OVER (ORDER BY drug_name) - 1 AS INTEGER) AS drug_encoded FROM (SELECT DISTINCT drug_name FROM m) x),
t AS (SELECT territory_id, CAST(row_number() OVER (ORDER BY territory_id) - 1 AS INTEGER) AS territory_encoded
      FROM (SELECT DISTINCT territory_id FROM m) x),
f AS (
    SELECT year_month, drug_name, territory_id, units_sold, revenue,
           lag(n_transactions, 1) OVER w AS n_transactions, lag(avg_unit_price, 1) OVER w AS avg_unit_price,
           CAST(month(year_month) AS INTEGER) AS month, CAST(quarter(year_month) AS INTEGER) AS quarter,
           CAST(year(year_month) AS INTEGER) AS year, CAST(isodow(year_month) - 1 AS INTEGER) AS day_of_week,
           CAST(CASE WHEN last_day(year_month) = year_month THEN 1 ELSE 0 END AS INTEGER) AS is_quarter_end,
           lag(units_sold, 1) OVER w AS lag_1, lag(units_sold, 3) OVER w AS lag_3, lag(units_sold, 6) OVER w AS lag_6,
           avg(CAST(units_sold AS DOUBLE)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
           COALESCE(stddev_samp(CAST(units_sold AS DOUBLE)) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0.0) AS rolling_std_3
    FROM m WINDOW w AS (PARTITION BY drug_name, territory_id ORDER BY year_month)
)
SELECT f.year_month, f.drug_name, f.territory_id, units_sold, revenue, n_transactions, avg_unit_price, month, quarter, year,
       day_of_week, is_quarter_end, lag_1, lag_3, lag_6, rolling_mean_3, rolling_std_3, drug_encoded, territory_encoded
FROM f JOIN d ON f.drug_name = d.drug_name JOIN t ON f.territory_id = t.territory_id
WHERE lag_1 IS NOT NULL
