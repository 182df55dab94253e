WITH s AS (
    SELECT t.region, CASE WHEN t.region IS NOT NULL THEN s.territory_id END AS territory_id,
           CAST(date_trunc('quarter', s.sale_date) AS DATE) AS quarter_start, s.revenue, s.units_sold
    FROM clean_pharma_sales s LEFT JOIN clean_territories t ON s.territory_id = t.territory_id
)
SELECT CAST(CASE grouping(region, territory_id, quarter_start) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       region, territory_id, quarter_start,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS transactions
FROM s GROUP BY ROLLUP (region, territory_id, quarter_start)
