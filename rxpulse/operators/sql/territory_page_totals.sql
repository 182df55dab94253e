WITH levels AS (SELECT unnest([0, 1, 2]) AS level),
facts AS (
    SELECT territory_id, 0 AS revenue, 0 AS units, 0 AS rx_value, 0 AS rx_count, 0 AS hcps, NULL AS touched FROM clean_territories
    UNION ALL SELECT territory_id, revenue, units_sold, 0, 0, 0, NULL FROM clean_pharma_sales
    UNION ALL
    SELECT h.territory_id, 0, 0, p.total_value, 1, 0, NULL
    FROM clean_prescriptions p LEFT JOIN clean_hcp_master h ON h.hcp_id = p.hcp_id
    UNION ALL SELECT territory_id, 0, 0, 0, 0, 1, NULL FROM clean_hcp_master
    UNION ALL SELECT territory_id, 0, 0, 0, 0, 0, hcp_id FROM clean_rep_activity
),
placed AS (
    SELECT level, CASE WHEN level > 0 THEN t.region END AS region, CASE WHEN level > 1 THEN t.territory_id END AS territory_id,
           revenue, units, rx_value, rx_count, hcps, touched
    FROM facts f LEFT JOIN clean_territories t ON t.territory_id = f.territory_id JOIN levels ON level = 0 OR t.territory_id IS NOT NULL
)
SELECT level, region, territory_id,
       CAST(COALESCE(sum(revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(COALESCE(sum(units), 0) AS BIGINT) AS total_units_sold,
       CAST(COALESCE(sum(rx_value), 0) AS DECIMAL(38,2)) AS total_rx_value,
       CAST(sum(rx_count) AS BIGINT) AS total_prescription_count,
       CAST(sum(hcps) AS BIGINT) AS hcp_count,
       CASE WHEN sum(hcps) = 0 THEN 0 ELSE CAST(COALESCE(sum(rx_value), 0) AS DOUBLE) / sum(hcps) END AS rx_value_per_hcp,
       CASE WHEN sum(hcps) = 0 THEN 0 ELSE CAST(count(DISTINCT touched) AS DOUBLE) / sum(hcps) END AS target_penetration
FROM placed
GROUP BY level, region, territory_id
