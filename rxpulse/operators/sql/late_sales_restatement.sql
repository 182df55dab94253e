WITH records AS (
    SELECT CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
           greatest(revenue, 0) AS revenue, min(loaded_at) AS loaded_at
    FROM pharma_sales
    WHERE drug_name IS NOT NULL AND revenue IS NOT NULL
    GROUP BY pharma_sales.sale_date, drug_name, territory_id, units_sold, unit_price, pharma_sales.revenue
),
months AS (
    SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month,
           count(*) AS transactions, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
    FROM records WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT sale_month, arrival_month, CAST(datediff('month', sale_month, arrival_month) AS INTEGER) AS lag_months, transactions, revenue,
       CAST(sum(revenue) OVER up AS DECIMAL(38,2)) AS revenue_to_date,
       CAST(sum(revenue) OVER up AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY sale_month) AS DOUBLE), 0) AS share_to_date
FROM months
WINDOW up AS (PARTITION BY sale_month ORDER BY arrival_month)
