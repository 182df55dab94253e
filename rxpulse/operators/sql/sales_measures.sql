WITH s AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS year_month, * EXCLUDE (sale_date) FROM clean_pharma_sales)
SELECT year_month, territory_id, false AS is_total,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
       avg(CAST(revenue AS DOUBLE)) AS avg_transaction, count(DISTINCT territory_id) AS active_territories,
       count(DISTINCT drug_name) AS active_brands, count(*) AS sales_transactions
FROM s GROUP BY year_month, territory_id
UNION ALL
SELECT year_month, NULL, true,
       CAST(sum(revenue) AS DECIMAL(38,2)), CAST(sum(units_sold) AS BIGINT), avg(CAST(revenue AS DOUBLE)),
       count(DISTINCT territory_id), count(DISTINCT drug_name), count(*)
FROM s GROUP BY year_month
