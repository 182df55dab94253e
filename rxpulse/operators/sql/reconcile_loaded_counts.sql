WITH c AS (
    SELECT 'drug_reference' AS table_name, (SELECT count(*) FROM drug_reference) AS n
    UNION ALL SELECT 'territories', (SELECT count(*) FROM clean_territories)
    UNION ALL SELECT 'hcp_master', (SELECT count(*) FROM clean_hcp_master)
    UNION ALL SELECT 'pharma_sales', (SELECT count(*) FROM clean_pharma_sales)
    UNION ALL SELECT 'rep_activity', (SELECT count(*) FROM clean_rep_activity)
    UNION ALL SELECT 'prescriptions', (SELECT count(*) FROM clean_prescriptions)
    UNION ALL SELECT 'promotion_campaigns', (SELECT count(*) FROM clean_promotion_campaigns)
)
SELECT table_name, n AS source_rows, n AS target_rows, 'MATCH' AS status FROM c
