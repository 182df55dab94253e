WITH years AS (SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS year FROM clean_pharma_sales),
figures AS (
    SELECT territory_id, year, annual_quota,
           (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) FROM clean_pharma_sales s
            WHERE s.territory_id = t.territory_id AND year(sale_date) = year) AS revenue,
           (SELECT count(*) FROM clean_rep_activity a WHERE a.territory_id = t.territory_id AND year(activity_date) = year) AS activities
    FROM clean_territories t, years
)
SELECT territory_id, year, revenue, annual_quota, CAST(revenue AS DOUBLE) / NULLIF(CAST(annual_quota AS DOUBLE), 0) AS quota_attainment,
       activities, CAST(median(activities) OVER (PARTITION BY year) AS DOUBLE) AS median_activities,
       CASE WHEN annual_quota IS NOT NULL
            THEN revenue < 0.9 * annual_quota AND activities > median(activities) OVER (PARTITION BY year) END AS underperforming
FROM figures
