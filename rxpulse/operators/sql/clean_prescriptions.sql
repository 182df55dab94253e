SELECT prescription_id, hcp_id, drug_name, therapeutic_class, prescription_date,
       CAST(CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS INTEGER) AS quantity,
       unit_price,
       CAST(CAST(CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS DECIMAL(10,0)) * unit_price AS DECIMAL(14,2))
           AS total_value
FROM (
    SELECT prescription_id, hcp_id, drug_name, therapeutic_class,
           CASE WHEN regexp_full_match(prescription_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(prescription_date, '%Y-%m-%d') AS DATE) END AS prescription_date,
           quantity, unit_price
    FROM prescriptions
    QUALIFY row_number() OVER (PARTITION BY prescription_id ORDER BY line_no) = 1
) f
WHERE prescription_date IS NOT NULL AND hcp_id IS NOT NULL AND drug_name IS NOT NULL
