WITH daily AS (
    SELECT drug_name, sale_date, sum(revenue) AS r, COALESCE(sum(units_sold), 0) AS u
    FROM clean_pharma_sales GROUP BY drug_name, sale_date
),
c AS (
    SELECT campaign_id, drug_name, start_date, end_date,
           CAST(CASE WHEN end_date - start_date + 1 > 0 THEN end_date - start_date + 1 END AS INTEGER) AS window_days
    FROM clean_promotion_campaigns
),
j AS (
    SELECT c.*, d.sale_date, d.r, d.u
    FROM c LEFT JOIN daily d
      ON d.drug_name = c.drug_name AND d.sale_date >= c.start_date - c.window_days AND d.sale_date <= c.end_date
),
a AS (
    SELECT campaign_id, drug_name, start_date, end_date, window_days,
           CAST(COALESCE(sum(r) FILTER (WHERE sale_date < start_date), 0) AS DECIMAL(38,2)) AS revenue_before,
           CAST(COALESCE(sum(r) FILTER (WHERE sale_date >= start_date), 0) AS DECIMAL(38,2)) AS revenue_during,
           CAST(COALESCE(sum(u) FILTER (WHERE sale_date < start_date), 0) AS BIGINT) AS units_before,
           CAST(COALESCE(sum(u) FILTER (WHERE sale_date >= start_date), 0) AS BIGINT) AS units_during
    FROM j GROUP BY campaign_id, drug_name, start_date, end_date, window_days
)
SELECT *,
       CAST(CASE WHEN revenue_before <> 0
            THEN round(CAST(revenue_during - revenue_before AS DECIMAL(30,4)) * 100 / CAST(revenue_before AS DECIMAL(30,4)), 2) END AS DOUBLE)
           AS revenue_change_pct
FROM a
