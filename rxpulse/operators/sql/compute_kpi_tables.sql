WITH m AS (SELECT date_trunc('month', sale_date) AS ym, sum(revenue) AS r FROM clean_pharma_sales GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(ym), max(ym), INTERVAL 1 MONTH)) AS DATE) AS ym FROM m),
c AS (SELECT cal.ym, CAST(COALESCE(m.r, 0) AS DOUBLE) AS x FROM cal LEFT JOIN m ON cal.ym = m.ym),
s AS (SELECT x, lag(x) OVER (ORDER BY ym) AS p FROM c),
steps AS (SELECT * FROM s WHERE p IS NOT NULL AND NOT (p = 0 AND x = 0)),
g AS (
    SELECT CASE WHEN count(*) FILTER (WHERE p = 0) > 0 THEN NULL WHEN count(*) = 0 THEN 0.0
                ELSE round(avg((x - p) / p) * 100, 2) END AS revenue_growth_pct FROM steps
),
drugs AS (SELECT drug_name, sum(revenue) AS r FROM clean_pharma_sales WHERE drug_name IS NOT NULL GROUP BY 1),
terrs AS (SELECT territory_id, sum(revenue) AS r FROM clean_pharma_sales WHERE territory_id IS NOT NULL GROUP BY 1)
SELECT (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM clean_pharma_sales) AS total_revenue,
       (SELECT revenue_growth_pct FROM g) AS revenue_growth_pct,
       (SELECT count(DISTINCT hcp_id) FROM clean_prescriptions) AS active_hcps,
       (SELECT count(DISTINCT hcp_id) FROM clean_hcp_master) AS total_hcps,
       (SELECT count(*) FROM clean_prescriptions) AS total_prescriptions,
       (SELECT CAST(COALESCE(sum(units_sold), 0) AS BIGINT) FROM clean_pharma_sales) AS total_units_sold,
       (SELECT CAST(round(avg(r), 2) AS DECIMAL(38,2)) FROM terrs) AS avg_revenue_per_territory,
       (SELECT drug_name FROM drugs ORDER BY r DESC, drug_name LIMIT 1) AS top_drug_by_revenue,
       (SELECT territory_id FROM terrs ORDER BY r DESC, territory_id LIMIT 1) AS top_territory_by_revenue,
       (SELECT count(DISTINCT drug_name) FROM clean_pharma_sales) AS n_drugs,
       (SELECT count(DISTINCT territory_id) FROM clean_pharma_sales) AS n_territories
