WITH rx AS (SELECT hcp_id, count(*) AS n, sum(total_value) AS v FROM clean_prescriptions GROUP BY hcp_id),
g AS (
    SELECT h.territory_id, h.specialty, count(DISTINCT h.hcp_id) AS hcp_count,
           CAST(COALESCE(sum(rx.n), 0) AS BIGINT) AS prescription_count,
           CAST(COALESCE(sum(rx.v), 0) AS DECIMAL(38,2)) AS prescription_value
    FROM clean_hcp_master h LEFT JOIN rx ON h.hcp_id = rx.hcp_id
    GROUP BY h.territory_id, h.specialty
)
SELECT territory_id, specialty, hcp_count, prescription_count, prescription_value,
       CAST(CASE WHEN sum(prescription_value) OVER (PARTITION BY territory_id) <> 0
            THEN round(CAST(prescription_value AS DECIMAL(30,4)) * 100
                       / CAST(sum(prescription_value) OVER (PARTITION BY territory_id) AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS territory_value_share_pct,
       CAST(rank() OVER (PARTITION BY territory_id ORDER BY prescription_value DESC) AS INTEGER) AS specialty_rank_in_territory
FROM g
