SELECT 'pharma_sales' AS table_name, min(sale_date) AS first_date, max(sale_date) AS last_date FROM clean_pharma_sales
UNION ALL SELECT 'prescriptions', min(prescription_date), max(prescription_date) FROM clean_prescriptions
UNION ALL SELECT 'rep_activity', min(activity_date), max(activity_date) FROM clean_rep_activity
