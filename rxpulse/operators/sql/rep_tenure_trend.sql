WITH active AS (
    SELECT rep_id, CAST(date_trunc('month', activity_date) AS DATE) AS year_month, count(*) AS n,
           count(*) FILTER (outcome = 'Positive') AS positive
    FROM clean_rep_activity GROUP BY ALL
),
months AS (
    SELECT rep_id, CAST(unnest(generate_series(min(year_month), max(year_month), INTERVAL 1 MONTH)) AS DATE) AS year_month
    FROM active GROUP BY rep_id
),
hired AS (
    SELECT rep_id, role, CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              THEN CAST(try_strptime(hire_date, '%Y-%m-%d') AS DATE) END AS hire_date
    FROM sales_reps QUALIFY row_number() OVER (PARTITION BY rep_id ORDER BY line_no) = 1
),
trend AS (
    SELECT rep_id, year_month, role, hire_date,
           CAST(datediff('month', hire_date, year_month) AS INTEGER) AS tenure_months,
           coalesce(n, 0) AS activities, CAST(positive AS DOUBLE) / n AS positive_rate
    FROM months LEFT JOIN active USING (rep_id, year_month) LEFT JOIN hired USING (rep_id)
)
SELECT *, activities - lag(activities) OVER past AS activities_change, positive_rate - lag(positive_rate) OVER past AS positive_rate_change
FROM trend
WINDOW past AS (PARTITION BY rep_id ORDER BY year_month)
