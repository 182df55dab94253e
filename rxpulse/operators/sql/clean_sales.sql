SELECT sale_date, drug_name, territory_id,
       CAST(CASE WHEN units_sold < 0 THEN 0 ELSE units_sold END AS INTEGER) AS units_sold,
       unit_price,
       CAST(CASE WHEN revenue < 0 THEN 0 ELSE revenue END AS DECIMAL(14,2)) AS revenue
FROM (
    SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           drug_name, territory_id, units_sold, unit_price, revenue
    FROM (SELECT DISTINCT sale_date, drug_name, territory_id, units_sold, unit_price, revenue FROM pharma_sales) d
    WHERE drug_name IS NOT NULL AND revenue IS NOT NULL
) p
WHERE sale_date IS NOT NULL
