SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       count(*) AS sales_transactions,
       count(DISTINCT territory_id) AS active_territories,
       count(DISTINCT drug_name) AS active_brands,
       CAST(round(avg(CAST(unit_price AS DECIMAL(30,4))), 2) AS DECIMAL(16,2)) AS avg_unit_price
FROM clean_pharma_sales
