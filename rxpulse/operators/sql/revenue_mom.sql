WITH m AS (SELECT date_trunc('month', sale_date) AS ym, sum(revenue) AS r FROM clean_pharma_sales GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(ym), max(ym), INTERVAL 1 MONTH)) AS DATE) AS ym FROM m),
c AS (SELECT cal.ym, CAST(COALESCE(m.r, 0) AS DECIMAL(38,2)) AS revenue FROM cal LEFT JOIN m ON cal.ym = m.ym),
l AS (SELECT ym, revenue, CAST(COALESCE(lag(revenue) OVER (ORDER BY ym), 0) AS DECIMAL(38,2)) AS previous_revenue FROM c)
SELECT ym AS year_month, revenue, previous_revenue,
       CASE WHEN previous_revenue = 0 THEN 0.0
            ELSE CAST(revenue - previous_revenue AS DOUBLE) / CAST(previous_revenue AS DOUBLE) END AS revenue_mom
FROM l
