SELECT drug_name,
       CAST(round(min(unit_price), 0) AS DOUBLE) AS min_price,
       CAST(round(avg(CAST(unit_price AS DECIMAL(30,4))), 0) AS DOUBLE) AS avg_price,
       CAST(round(max(unit_price), 0) AS DOUBLE) AS max_price
FROM clean_pharma_sales WHERE drug_name IS NOT NULL GROUP BY drug_name
