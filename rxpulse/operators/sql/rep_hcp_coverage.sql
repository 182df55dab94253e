WITH c AS (
    SELECT rep_id, rep_name, territory_id, count(DISTINCT hcp_id) AS hcp_covered
    FROM clean_rep_activity WHERE hcp_id IS NOT NULL GROUP BY rep_id, rep_name, territory_id
),
h AS (SELECT territory_id, count(*) AS n FROM clean_hcp_master WHERE territory_id IS NOT NULL GROUP BY territory_id)
SELECT c.rep_id, c.rep_name, c.territory_id, c.hcp_covered, h.n AS territory_hcp_count,
       CAST(round(CAST(c.hcp_covered AS DECIMAL(30,4)) * 100 / CAST(h.n AS DECIMAL(30,4)), 2) AS DOUBLE) AS hcp_coverage_pct
FROM c JOIN h ON c.territory_id = h.territory_id
