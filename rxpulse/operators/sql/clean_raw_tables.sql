SELECT 'territories' AS table_name, (SELECT count(*) FROM territories) AS rows_in, (SELECT count(*) FROM clean_territories) AS rows_out
UNION ALL SELECT 'hcp_master', (SELECT count(*) FROM hcp_master), (SELECT count(*) FROM clean_hcp_master)
UNION ALL SELECT 'pharma_sales', (SELECT count(*) FROM pharma_sales), (SELECT count(*) FROM clean_pharma_sales)
UNION ALL SELECT 'rep_activity', (SELECT count(*) FROM rep_activity), (SELECT count(*) FROM clean_rep_activity)
UNION ALL SELECT 'prescriptions', (SELECT count(*) FROM prescriptions), (SELECT count(*) FROM clean_prescriptions)
UNION ALL SELECT 'promotion_campaigns', (SELECT count(*) FROM promotion_campaigns), (SELECT count(*) FROM clean_promotion_campaigns)
