WITH r AS (
    SELECT rep_id, rep_name, territory_id, count(*) AS total_activities,
           CAST(round(CAST(count(*) FILTER (WHERE outcome = 'Positive') AS DECIMAL(30,4)) * 100 / CAST(count(*) AS DECIMAL(30,4)), 2) AS DOUBLE)
               AS positive_outcome_rate_pct
    FROM clean_rep_activity GROUP BY rep_id, rep_name, territory_id
),
s AS (
    SELECT territory_id, sum(revenue) AS v FROM clean_pharma_sales
    WHERE sale_date >= DATE '2024-01-01' AND sale_date < DATE '2026-01-01' GROUP BY territory_id
),
rx AS (
    SELECT h.territory_id, sum(p.total_value) AS v
    FROM clean_prescriptions p JOIN clean_hcp_master h ON p.hcp_id = h.hcp_id GROUP BY h.territory_id
)
SELECT r.rep_id, r.rep_name, r.territory_id, r.total_activities, r.positive_outcome_rate_pct,
       CAST(COALESCE(s.v, 0) AS DECIMAL(38,2)) AS territory_sales_revenue,
       CAST(COALESCE(rx.v, 0) AS DECIMAL(38,2)) AS territory_rx_value
FROM r LEFT JOIN s ON r.territory_id = s.territory_id LEFT JOIN rx ON r.territory_id = rx.territory_id
