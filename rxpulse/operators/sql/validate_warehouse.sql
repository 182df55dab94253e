WITH checks AS (
    SELECT 'sales_territory' AS check_name, count(*) AS missing_keys FROM (
        SELECT territory_id FROM clean_pharma_sales EXCEPT SELECT territory_id FROM clean_territories) x
    UNION ALL SELECT 'hcp_territory', count(*) FROM (
        SELECT territory_id FROM clean_hcp_master EXCEPT SELECT territory_id FROM clean_territories) x
    UNION ALL SELECT 'rx_hcp', count(*) FROM (
        SELECT hcp_id FROM clean_prescriptions EXCEPT SELECT hcp_id FROM clean_hcp_master) x
    UNION ALL SELECT 'rx_drug', count(*) FROM (
        SELECT drug_name FROM clean_prescriptions EXCEPT SELECT drug_name FROM clean_pharma_sales) x
    UNION ALL SELECT 'rep_territory', count(*) FROM (
        SELECT territory_id FROM clean_rep_activity EXCEPT SELECT territory_id FROM clean_territories) x
    UNION ALL SELECT 'rep_hcp', count(*) FROM (
        SELECT hcp_id FROM clean_rep_activity EXCEPT SELECT hcp_id FROM clean_hcp_master) x
    UNION ALL SELECT 'promo_drug', count(*) FROM (
        SELECT drug_name FROM clean_promotion_campaigns EXCEPT SELECT drug_name FROM clean_pharma_sales) x
)
SELECT check_name, missing_keys, CASE WHEN missing_keys = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM checks
