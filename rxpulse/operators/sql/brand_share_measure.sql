WITH p AS (SELECT territory_id, drug_name, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM clean_pharma_sales GROUP BY 1, 2),
t AS (SELECT territory_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS territory_revenue FROM p GROUP BY 1)
SELECT p.territory_id, p.drug_name, p.revenue, t.territory_revenue,
       CASE WHEN t.territory_revenue = 0 OR t.territory_revenue IS NULL THEN 0.0
            ELSE CAST(p.revenue AS DOUBLE) / CAST(t.territory_revenue AS DOUBLE) END AS brand_share
FROM p JOIN t ON p.territory_id IS NOT DISTINCT FROM t.territory_id
