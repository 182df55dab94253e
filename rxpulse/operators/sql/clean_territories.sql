SELECT territory_id, territory_name, region, state_coverage,
       CAST(CASE WHEN assigned_rep_count < 0 THEN 0 ELSE assigned_rep_count END AS INTEGER) AS assigned_rep_count,
       target_hcp_count,
       CAST(CASE WHEN annual_quota < 0 THEN 0 ELSE annual_quota END AS DECIMAL(14,2)) AS annual_quota
FROM territories
QUALIFY row_number() OVER (PARTITION BY territory_id ORDER BY line_no) = 1
