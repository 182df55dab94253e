SELECT 'pharma_sales' AS table_name, 'drug_name' AS column_name, drug_name AS value, count(*) AS frequency FROM clean_pharma_sales GROUP BY 3
UNION ALL SELECT 'territories', 'region', region, count(*) FROM clean_territories GROUP BY 3
UNION ALL SELECT 'hcp_master', 'specialty', specialty, count(*) FROM clean_hcp_master GROUP BY 3
UNION ALL SELECT 'hcp_master', 'tier', tier, count(*) FROM clean_hcp_master GROUP BY 3
UNION ALL SELECT 'hcp_master', 'state', state, count(*) FROM clean_hcp_master GROUP BY 3
UNION ALL SELECT 'rep_activity', 'activity_type', activity_type, count(*) FROM clean_rep_activity GROUP BY 3
UNION ALL SELECT 'rep_activity', 'outcome', outcome, count(*) FROM clean_rep_activity GROUP BY 3
UNION ALL SELECT 'prescriptions', 'therapeutic_class', therapeutic_class, count(*) FROM clean_prescriptions GROUP BY 3
UNION ALL SELECT 'promotion_campaigns', 'channel', channel, count(*) FROM clean_promotion_campaigns GROUP BY 3
