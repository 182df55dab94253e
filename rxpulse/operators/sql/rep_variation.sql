WITH r AS (
    SELECT rep_id, CAST(count(activity_type) AS DOUBLE) AS activities, CAST(count(DISTINCT hcp_id) AS DOUBLE) AS unique_hcps,
           CAST(count(*) FILTER (WHERE outcome = 'Positive') AS DOUBLE) / count(*) AS positive_rate
    FROM clean_rep_activity GROUP BY rep_id
), l AS (UNPIVOT r ON activities, unique_hcps, positive_rate INTO NAME metric VALUE v)
SELECT metric, min(v) AS min_value, median(v) AS median_value, max(v) AS max_value FROM l GROUP BY metric
