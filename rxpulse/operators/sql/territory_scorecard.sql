WITH s AS (SELECT territory_id, sum(revenue) AS r, sum(units_sold) AS u FROM clean_pharma_sales GROUP BY territory_id),
rx AS (
    SELECT h.territory_id, sum(p.total_value) AS v, count(*) AS n
    FROM clean_prescriptions p JOIN clean_hcp_master h ON p.hcp_id = h.hcp_id GROUP BY h.territory_id
),
hc AS (SELECT territory_id, count(*) AS n FROM clean_hcp_master GROUP BY territory_id),
a AS (SELECT territory_id, count(*) AS n, count(DISTINCT rep_id) AS reps FROM clean_rep_activity GROUP BY territory_id)
SELECT t.territory_id, t.territory_name, t.region,
       CAST(COALESCE(s.r, 0) AS DECIMAL(38,2)) AS sales_revenue,
       CAST(COALESCE(s.u, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(rx.v, 0) AS DECIMAL(38,2)) AS prescription_value,
       CAST(COALESCE(rx.n, 0) AS BIGINT) AS prescription_count,
       CAST(COALESCE(hc.n, 0) AS BIGINT) AS hcp_count,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS activity_count,
       CAST(COALESCE(a.reps, 0) AS BIGINT) AS active_reps
FROM clean_territories t
LEFT JOIN s ON t.territory_id = s.territory_id
LEFT JOIN rx ON t.territory_id = rx.territory_id
LEFT JOIN hc ON t.territory_id = hc.territory_id
LEFT JOIN a ON t.territory_id = a.territory_id
