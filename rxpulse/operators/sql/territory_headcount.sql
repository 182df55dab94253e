WITH h AS (SELECT territory_id, count(*) AS n FROM clean_hcp_master WHERE territory_id IS NOT NULL GROUP BY 1),
rt AS (SELECT rep_id, arg_min(territory_id, line_no) AS territory_id FROM clean_rep_activity WHERE territory_id IS NOT NULL GROUP BY 1),
r AS (SELECT territory_id, count(*) AS n FROM rt GROUP BY 1)
SELECT COALESCE(h.territory_id, r.territory_id) AS territory_id,
       CAST(COALESCE(h.n, 0) AS BIGINT) AS hcp_count, CAST(COALESCE(r.n, 0) AS BIGINT) AS rep_count
FROM h FULL OUTER JOIN r ON h.territory_id = r.territory_id
