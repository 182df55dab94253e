WITH t AS (SELECT rep_id, territory_id, count(DISTINCT hcp_id) AS hcps_touched FROM clean_rep_activity GROUP BY 1, 2),
h AS (SELECT territory_id, count(*) AS n FROM clean_hcp_master GROUP BY 1)
SELECT t.rep_id, t.territory_id, t.hcps_touched, CAST(COALESCE(h.n, 0) AS BIGINT) AS territory_hcp_rows,
       CASE WHEN COALESCE(h.n, 0) = 0 THEN 0.0 ELSE CAST(t.hcps_touched AS DOUBLE) / h.n END AS hcp_coverage
FROM t LEFT JOIN h ON t.territory_id = h.territory_id
