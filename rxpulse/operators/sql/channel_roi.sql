WITH g AS (
    SELECT channel, count(*) AS campaign_count,
           CAST(sum(budget) AS DECIMAL(38,2)) AS total_budget,
           CAST(sum(revenue_after - revenue_before) AS DECIMAL(38,2)) AS incremental_revenue,
           CAST(sum(prescriptions_after - prescriptions_before) AS BIGINT) AS incremental_prescriptions,
           avg(CASE WHEN hcps_targeted <> 0 THEN CAST(hcps_reached AS DOUBLE) / hcps_targeted END) AS reach
    FROM clean_promotion_campaigns GROUP BY channel
)
SELECT channel, campaign_count, total_budget, incremental_revenue, incremental_prescriptions,
       CAST(CASE WHEN total_budget <> 0
            THEN round(CAST(incremental_revenue AS DECIMAL(30,4)) / CAST(total_budget AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS channel_roi_multiple,
       round(reach * 100, 2) AS avg_reach_rate_pct
FROM g
