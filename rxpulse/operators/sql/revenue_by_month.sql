WITH m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS year_month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
           FROM clean_pharma_sales GROUP BY 1),
l AS (SELECT *, lag(revenue) OVER (ORDER BY year_month) AS p FROM m)
SELECT year_month, revenue,
       CASE WHEN p <> 0 THEN CAST(revenue - p AS DOUBLE) * 100 / CAST(p AS DOUBLE) END AS mom_change_pct
FROM l
