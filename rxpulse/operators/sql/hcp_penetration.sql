SELECT t.n AS touched_hcps, h.n AS total_hcps, CASE WHEN h.n = 0 THEN NULL ELSE CAST(t.n AS DOUBLE) / h.n END AS penetration
FROM (SELECT count(DISTINCT hcp_id) AS n FROM clean_rep_activity) t, (SELECT count(*) AS n FROM clean_hcp_master) h
