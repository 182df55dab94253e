WITH b AS (SELECT drug_name, sum(revenue) AS r FROM clean_pharma_sales GROUP BY drug_name)
SELECT drug_name, CAST(r AS DECIMAL(38,2)) AS revenue,
       CAST(round(CAST(r AS DECIMAL(30,4)) * 100 / CAST(sum(r) OVER () AS DECIMAL(30,4)), 2) AS DOUBLE) AS revenue_share_pct,
       CAST(rank() OVER (ORDER BY r DESC) AS INTEGER) AS revenue_rank
FROM b
