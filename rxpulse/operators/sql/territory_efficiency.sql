WITH hc AS (SELECT territory_id, count(*) AS n FROM clean_hcp_master GROUP BY territory_id),
rx AS (
    SELECT h.territory_id, sum(p.total_value) AS v, count(*) AS n
    FROM clean_prescriptions p JOIN clean_hcp_master h ON p.hcp_id = h.hcp_id GROUP BY h.territory_id
),
j AS (
    SELECT t.territory_id, t.territory_name, t.region, hc.n AS hcp_count,
           CAST(COALESCE(rx.v, 0) AS DECIMAL(38,2)) AS v, CAST(COALESCE(rx.n, 0) AS BIGINT) AS n
    FROM clean_territories t LEFT JOIN hc ON t.territory_id = hc.territory_id LEFT JOIN rx ON t.territory_id = rx.territory_id
)
SELECT territory_id, territory_name, region, CAST(hcp_count AS BIGINT) AS hcp_count, v AS total_rx_value, n AS total_prescriptions,
       CAST(round(CAST(v AS DECIMAL(30,4)) / CAST(hcp_count AS DECIMAL(30,4)), 2) AS DOUBLE) AS rx_value_per_hcp,
       CAST(round(CAST(n AS DECIMAL(30,4)) / CAST(hcp_count AS DECIMAL(30,4)), 2) AS DOUBLE) AS prescriptions_per_hcp
FROM j
