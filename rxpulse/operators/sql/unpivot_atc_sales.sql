WITH d AS (
    SELECT COALESCE(
               CASE WHEN regexp_full_match(datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(datum, '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(datum, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(datum, '%m/%d/%Y') AS DATE) END
           ) AS sale_date, *
    FROM atc_sales_wide
), kept AS (
    SELECT * EXCLUDE (datum) FROM d WHERE sale_date IS NOT NULL
), l AS (
    SELECT * FROM kept
    UNPIVOT INCLUDE NULLS (units_sold FOR drug_name IN (M01AB, M01AE, N02BA, N02BE, N05B, N05C, R03, R06))
)
SELECT sale_date, drug_name, 'KAGGLE-MONTHLY' AS territory_id, units_sold, 1.0 AS unit_price,
       CASE WHEN units_sold < 0 THEN 0.0 ELSE units_sold END AS revenue
FROM l
