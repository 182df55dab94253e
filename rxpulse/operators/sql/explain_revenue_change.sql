WITH drugs AS (
    SELECT territory_id, drug_name, CAST(date_trunc('month', sale_date) AS DATE) AS m,
           coalesce(sum(units_sold), 0) AS u, sum(revenue) AS r
    FROM clean_pharma_sales GROUP BY ALL
),
pairs AS (
    SELECT coalesce(a.territory_id, b.territory_id) AS territory_id, coalesce(a.m, CAST(b.m + INTERVAL 1 YEAR AS DATE)) AS year_month,
           coalesce(a.u, 0) AS u, coalesce(a.r, 0) AS r, coalesce(b.u, 0) AS u0, coalesce(b.r, 0) AS r0
    FROM drugs a FULL JOIN drugs b
      ON a.territory_id IS NOT DISTINCT FROM b.territory_id AND a.drug_name = b.drug_name AND a.m = CAST(b.m + INTERVAL 1 YEAR AS DATE)
),
split AS (
    SELECT *, CASE WHEN u > 0 AND u0 > 0 THEN u * CAST(r0 AS DOUBLE) / u0 END AS old_price FROM pairs
    WHERE year_month BETWEEN (SELECT min(m) + INTERVAL 1 YEAR FROM drugs) AND (SELECT max(m) FROM drugs)
)
SELECT territory_id, year_month, CAST(sum(r) AS DECIMAL(38,2)) AS revenue, CAST(sum(r0) AS DECIMAL(38,2)) AS previous_revenue,
       round(coalesce(sum(old_price - r0), 0), 2) AS volume_effect, round(coalesce(sum(r - old_price), 0), 2) AS price_effect,
       round(coalesce(sum(CASE WHEN old_price IS NULL THEN CAST(r - r0 AS DOUBLE) END), 0), 2) AS assortment_effect
FROM split GROUP BY ALL
