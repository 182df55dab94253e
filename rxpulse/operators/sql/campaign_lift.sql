SELECT campaign_id, campaign_name, drug_name, channel, budget, prescriptions_before, prescriptions_after,
       CAST(prescriptions_after - prescriptions_before AS INTEGER) AS incremental_prescriptions,
       CAST(CASE WHEN prescriptions_before <> 0
            THEN round(CAST(prescriptions_after - prescriptions_before AS DECIMAL(30,4)) * 100 / CAST(prescriptions_before AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS prescription_lift_pct,
       revenue_before, revenue_after,
       CAST(revenue_after - revenue_before AS DECIMAL(15,2)) AS incremental_revenue,
       CAST(CASE WHEN budget <> 0
            THEN round(CAST(revenue_after - revenue_before AS DECIMAL(30,4)) / CAST(budget AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS revenue_roi_multiple
FROM clean_promotion_campaigns
