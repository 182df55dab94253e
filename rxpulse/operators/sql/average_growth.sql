WITH m AS (SELECT date_trunc('month', sale_date) AS ym, sum(revenue) AS r FROM clean_pharma_sales GROUP BY 1),
cal AS (
    SELECT CAST(unnest(generate_series(min(ym), max(ym), INTERVAL 1 MONTH)) AS DATE) AS ym FROM m
),
c AS (SELECT cal.ym, CAST(COALESCE(m.r, 0) AS DOUBLE) AS x FROM cal LEFT JOIN m ON cal.ym = m.ym),
s AS (SELECT x, lag(x) OVER (ORDER BY ym) AS p FROM c),
steps AS (SELECT * FROM s WHERE p IS NOT NULL AND NOT (p = 0 AND x = 0))
SELECT CASE WHEN count(*) FILTER (WHERE p = 0) > 0 THEN NULL
            WHEN count(*) = 0 THEN 0.0
            ELSE round(avg((x - p) / p) * 100, 2) END AS revenue_growth_pct
FROM steps
