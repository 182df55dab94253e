WITH rx AS (
    SELECT h.territory_id, sum(p.total_value) AS v, count(*) AS n
    FROM clean_prescriptions p JOIN clean_hcp_master h ON p.hcp_id = h.hcp_id GROUP BY h.territory_id
),
hc AS (SELECT territory_id, count(DISTINCT hcp_id) AS n FROM clean_hcp_master GROUP BY territory_id),
e AS (SELECT territory_id, count(DISTINCT hcp_id) AS n FROM clean_rep_activity GROUP BY territory_id),
j AS (
    SELECT t.territory_id, CAST(COALESCE(rx.v, 0) AS DECIMAL(38,2)) AS total_rx_value,
           CAST(COALESCE(rx.n, 0) AS BIGINT) AS total_prescription_count, CAST(COALESCE(hc.n, 0) AS BIGINT) AS hcp_count,
           COALESCE(e.n, 0) AS engaged
    FROM clean_territories t LEFT JOIN rx ON t.territory_id = rx.territory_id
    LEFT JOIN hc ON t.territory_id = hc.territory_id LEFT JOIN e ON t.territory_id = e.territory_id
)
SELECT territory_id, total_rx_value, total_prescription_count, hcp_count,
       CASE WHEN hcp_count = 0 THEN 0.0 ELSE CAST(total_rx_value AS DOUBLE) / hcp_count END AS rx_value_per_hcp,
       CASE WHEN hcp_count = 0 THEN 0.0 ELSE CAST(engaged AS DOUBLE) / hcp_count END AS target_penetration
FROM j
