WITH m AS (
    SELECT date_trunc('month', sale_date) AS sales_month,
           CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(units_sold) AS BIGINT) AS units_sold
    FROM clean_pharma_sales GROUP BY 1
), l AS (
    SELECT *, lag(revenue) OVER (ORDER BY sales_month) AS pr, lag(units_sold) OVER (ORDER BY sales_month) AS pu FROM m
)
SELECT CAST(sales_month AS DATE) AS sales_month, revenue, units_sold,
       CAST(CASE WHEN pr <> 0 THEN round(CAST(revenue - pr AS DECIMAL(30,4)) * 100 / CAST(pr AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS revenue_mom_growth_pct,
       CAST(CASE WHEN pu <> 0 THEN round(CAST(units_sold - pu AS DECIMAL(30,4)) * 100 / CAST(pu AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS units_mom_growth_pct
FROM l
