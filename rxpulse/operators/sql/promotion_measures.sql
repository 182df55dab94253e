WITH g AS (
    SELECT channel, CAST(sum(budget) AS DECIMAL(38,2)) AS total_budget,
           CAST(sum(revenue_after) - sum(revenue_before) AS DECIMAL(38,2)) AS incremental_revenue,
           CAST(sum(prescriptions_after) - sum(prescriptions_before) AS BIGINT) AS rx_lift,
           sum(prescriptions_before) AS b, sum(hcps_reached) AS r, sum(hcps_targeted) AS t
    FROM clean_promotion_campaigns GROUP BY channel
)
SELECT channel, total_budget, incremental_revenue,
       COALESCE(CASE WHEN total_budget <> 0 THEN CAST(incremental_revenue AS DOUBLE) / CAST(total_budget AS DOUBLE) END, 0.0) AS roi_multiple,
       rx_lift,
       COALESCE(CASE WHEN b <> 0 THEN CAST(rx_lift AS DOUBLE) / b END, 0.0) AS rx_lift_rate,
       COALESCE(CASE WHEN r <> 0 THEN CAST(total_budget AS DOUBLE) / r END, 0.0) AS cost_per_hcp_reached,
       COALESCE(CASE WHEN t <> 0 THEN CAST(r AS DOUBLE) / t END, 0.0) AS reach_rate,
       COALESCE(CASE WHEN r <> 0 THEN CAST(incremental_revenue AS DOUBLE) / r END, 0.0) AS incremental_revenue_per_hcp
FROM g
