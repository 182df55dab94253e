SELECT 'territories' AS tbl, count(*) AS cnt FROM territories
UNION ALL SELECT 'hcp_master', count(*) FROM hcp_master
UNION ALL SELECT 'pharma_sales', count(*) FROM pharma_sales
UNION ALL SELECT 'rep_activity', count(*) FROM rep_activity
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'promotion_campaigns', count(*) FROM promotion_campaigns
UNION ALL SELECT 'drug_label_pages', count(*) FROM drug_label_pages
UNION ALL SELECT 'atc_sales_wide', count(*) FROM atc_sales_wide
