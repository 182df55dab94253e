WITH dated AS (
    SELECT 'pharma_sales' AS table_name, sale_date AS day, drug_name IS NULL OR revenue IS NULL AS incomplete,
           row_number() OVER (PARTITION BY sale_date, drug_name, territory_id, units_sold, unit_price, revenue) AS copy
    FROM pharma_sales
    UNION ALL
    SELECT 'rep_activity', activity_date, rep_id IS NULL,
           row_number() OVER (PARTITION BY rep_id, rep_name, territory_id, hcp_id, activity_type, activity_date,
                                           duration_minutes, samples_left, outcome)
    FROM rep_activity
    UNION ALL
    SELECT 'prescriptions', prescription_date, hcp_id IS NULL OR drug_name IS NULL,
           row_number() OVER (PARTITION BY prescription_id ORDER BY line_no)
    FROM prescriptions
    UNION ALL
    SELECT 'hcp_master', '2000-01-01', false, row_number() OVER (PARTITION BY hcp_id ORDER BY line_no) FROM hcp_master
    UNION ALL
    SELECT 'territories', '2000-01-01', false, row_number() OVER (PARTITION BY territory_id ORDER BY line_no) FROM territories
),
judged AS (
    SELECT table_name,
           CASE WHEN copy > 1 THEN 'repeat' WHEN incomplete THEN 'missing_value'
                WHEN NOT COALESCE(regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day, '%Y-%m-%d') IS NOT NULL, false)
                THEN 'bad_date' END AS reason
    FROM dated
)
SELECT table_name, reason, count(*) AS rows FROM judged WHERE reason IS NOT NULL GROUP BY table_name, reason
