WITH o AS (
    SELECT 'hcp_territory' AS relation, count(*) AS orphans FROM clean_hcp_master h
        WHERE NOT EXISTS (SELECT 1 FROM clean_territories t WHERE t.territory_id = h.territory_id)
    UNION ALL SELECT 'sales_territory', count(*) FROM clean_pharma_sales s
        WHERE s.territory_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_territories t WHERE t.territory_id = s.territory_id)
    UNION ALL SELECT 'rep_territory', count(*) FROM clean_rep_activity a
        WHERE a.territory_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_territories t WHERE t.territory_id = a.territory_id)
    UNION ALL SELECT 'rx_hcp', count(*) FROM clean_prescriptions p
        WHERE NOT EXISTS (SELECT 1 FROM clean_hcp_master h WHERE h.hcp_id = p.hcp_id)
    UNION ALL SELECT 'rep_hcp', count(*) FROM clean_rep_activity a
        WHERE a.hcp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_hcp_master h WHERE h.hcp_id = a.hcp_id)
)
SELECT relation, orphans, CASE WHEN orphans = 0 THEN 'OK' ELSE 'ORPHANS' END AS status FROM o
