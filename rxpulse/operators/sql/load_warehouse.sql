SELECT 'drug_reference' AS table_name, (SELECT count(*) FROM drug_reference) AS rows, 'loaded' AS status
UNION ALL SELECT 'territories', (SELECT count(*) FROM clean_territories), 'loaded'
UNION ALL SELECT 'hcp_master', (SELECT count(*) FROM clean_hcp_master), 'loaded'
UNION ALL SELECT 'pharma_sales', (SELECT count(*) FROM clean_pharma_sales), 'loaded'
UNION ALL SELECT 'rep_activity', (SELECT count(*) FROM clean_rep_activity), 'loaded'
UNION ALL SELECT 'prescriptions', (SELECT count(*) FROM clean_prescriptions), 'loaded'
UNION ALL SELECT 'promotion_campaigns', (SELECT count(*) FROM clean_promotion_campaigns), 'loaded'
