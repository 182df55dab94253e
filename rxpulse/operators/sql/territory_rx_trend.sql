WITH m AS (
    SELECT h.territory_id, CAST(date_trunc('month', p.prescription_date) AS DATE) AS year_month,
           CAST(sum(p.total_value) AS DECIMAL(38,2)) AS rx_value, count(*) AS rx_count
    FROM clean_prescriptions p JOIN clean_hcp_master h ON p.hcp_id = h.hcp_id
    GROUP BY 1, 2
), l AS (SELECT *, lag(rx_value) OVER (PARTITION BY territory_id ORDER BY year_month) AS p FROM m)
SELECT territory_id, year_month, rx_value, rx_count,
       CAST(CASE WHEN p <> 0 THEN round(CAST(rx_value - p AS DECIMAL(30,4)) * 100 / CAST(p AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS value_growth_pct
FROM l
