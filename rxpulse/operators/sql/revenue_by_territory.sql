WITH t AS (SELECT territory_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM clean_pharma_sales
           WHERE territory_id IS NOT NULL GROUP BY 1)
SELECT territory_id, revenue, CAST(revenue AS DOUBLE) * 100 / CAST(sum(revenue) OVER () AS DOUBLE) AS share_pct FROM t
