WITH e AS (SELECT territory_id, count(DISTINCT hcp_id) AS n FROM clean_rep_activity GROUP BY territory_id)
SELECT t.territory_id, t.territory_name, t.region, t.target_hcp_count,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS engaged_hcp_count,
       CAST(t.target_hcp_count - COALESCE(e.n, 0) AS BIGINT) AS hcp_gap_to_target,
       CAST(CASE WHEN t.target_hcp_count <> 0
            THEN round(CAST(COALESCE(e.n, 0) AS DECIMAL(30,4)) * 100 / CAST(t.target_hcp_count AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS target_penetration_pct
FROM clean_territories t LEFT JOIN e ON t.territory_id = e.territory_id
