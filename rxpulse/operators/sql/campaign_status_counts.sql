WITH c AS (
    SELECT budget, revenue_after - revenue_before AS uplift,
           CASE WHEN budget <> 0 THEN CAST(revenue_after - revenue_before AS DOUBLE) / CAST(budget AS DOUBLE) END AS roi
    FROM clean_promotion_campaigns
)
SELECT CASE WHEN budget = 0 AND uplift IS NOT NULL THEN CASE WHEN uplift > 0 THEN 'SUCCESS' ELSE 'FAILED' END
            WHEN roi > 0.5 THEN 'SUCCESS'
            WHEN roi > -0.1 THEN 'NEUTRAL'
            ELSE 'FAILED' END AS status,
       count(*) AS campaigns
FROM c GROUP BY 1
