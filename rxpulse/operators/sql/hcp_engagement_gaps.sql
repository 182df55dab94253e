WITH ref AS (SELECT max(activity_date) AS r FROM clean_rep_activity),
touched AS (SELECT hcp_id, max(activity_date) AS last_activity_date FROM clean_rep_activity WHERE hcp_id IS NOT NULL GROUP BY 1),
p AS (
    SELECT hcp_id, CAST(sum(total_value) AS DECIMAL(38,2)) AS rx_value, count(*) AS rx_count,
           max(prescription_date) AS last_prescription_date
    FROM clean_prescriptions GROUP BY 1
),
q AS (
    SELECT h.territory_id, p.hcp_id, p.rx_value, p.rx_count, p.last_prescription_date, t.last_activity_date,
           CAST(ref.r - t.last_activity_date AS INTEGER) AS days_since_activity
    FROM p LEFT JOIN touched t ON p.hcp_id = t.hcp_id CROSS JOIN ref LEFT JOIN clean_hcp_master h ON p.hcp_id = h.hcp_id
    WHERE t.last_activity_date IS NULL OR t.last_activity_date <= ref.r - 90
)
SELECT *, CAST(row_number() OVER (PARTITION BY territory_id ORDER BY rx_value DESC, hcp_id) AS INTEGER) AS value_rank_in_territory
FROM q
QUALIFY value_rank_in_territory <= 50
