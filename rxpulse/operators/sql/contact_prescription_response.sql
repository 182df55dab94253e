WITH contacts AS (
    SELECT rep_id, activity_type, hcp_id, activity_date, row_number() OVER () AS contact
    FROM clean_rep_activity WHERE hcp_id IS NOT NULL
),
near AS (
    SELECT c.contact, p.prescription_date < c.activity_date AS earlier, COALESCE(p.total_value, 0) AS value
    FROM contacts c JOIN clean_prescriptions p
      ON p.hcp_id = c.hcp_id AND p.prescription_date <> c.activity_date
     AND p.prescription_date BETWEEN c.activity_date - 30 AND c.activity_date + 30
),
sums AS (
    SELECT contact, count(*) FILTER (earlier) AS rx_before, count(*) FILTER (NOT earlier) AS rx_after,
           sum(value) FILTER (earlier) AS value_before, sum(value) FILTER (NOT earlier) AS value_after
    FROM near GROUP BY contact
)
SELECT rep_id, activity_type, count(*) AS contacts,
       CAST(COALESCE(sum(rx_before), 0) AS BIGINT) AS rx_before, CAST(COALESCE(sum(rx_after), 0) AS BIGINT) AS rx_after,
       CAST(COALESCE(sum(value_before), 0) AS DECIMAL(38,2)) AS value_before,
       CAST(COALESCE(sum(value_after), 0) AS DECIMAL(38,2)) AS value_after,
       CASE WHEN sum(rx_before) > 0 THEN CAST(sum(rx_after) - sum(rx_before) AS DOUBLE) / sum(rx_before) END AS rx_lift
FROM contacts LEFT JOIN sums USING (contact)
GROUP BY rep_id, activity_type
