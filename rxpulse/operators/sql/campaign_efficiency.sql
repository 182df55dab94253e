SELECT campaign_id, campaign_name, drug_name, channel, budget, hcps_targeted, hcps_reached,
       CAST(CASE WHEN hcps_reached <> 0 THEN round(CAST(budget AS DECIMAL(30,4)) / CAST(hcps_reached AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS cost_per_hcp_reached,
       CAST(revenue_after - revenue_before AS DECIMAL(15,2)) AS incremental_revenue,
       CAST(CASE WHEN hcps_reached <> 0
            THEN round(CAST(revenue_after - revenue_before AS DECIMAL(30,4)) / CAST(hcps_reached AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS incremental_revenue_per_hcp,
       CAST(CASE WHEN hcps_targeted <> 0
            THEN round(CAST(hcps_reached AS DECIMAL(30,4)) * 100 / CAST(hcps_targeted AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS reach_rate_pct
FROM clean_promotion_campaigns
