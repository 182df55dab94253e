SELECT rep_id, rep_name, territory_id,
       count(*) AS total_activities,
       count(DISTINCT hcp_id) AS unique_hcps_touched,
       CAST(round(avg(CAST(duration_minutes AS DECIMAL(30,4))), 1) AS DOUBLE) AS avg_duration_minutes,
       count(*) FILTER (WHERE activity_type = 'Visit') AS visits,
       count(*) FILTER (WHERE activity_type = 'Phone Call') AS phone_calls,
       count(*) FILTER (WHERE activity_type = 'Virtual Meeting') AS virtual_meetings,
       CAST(round(CAST(count(*) FILTER (WHERE outcome = 'Positive') AS DECIMAL(30,4)) * 100 / CAST(count(*) AS DECIMAL(30,4)), 2) AS DOUBLE)
           AS positive_outcome_rate_pct
FROM clean_rep_activity
GROUP BY rep_id, rep_name, territory_id
