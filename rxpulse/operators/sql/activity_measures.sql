SELECT territory_id, count(DISTINCT rep_id) AS total_reps, count(*) AS total_activities,
       CAST(count(*) FILTER (WHERE outcome = 'Positive') AS DOUBLE) / count(*) AS positive_outcome_rate,
       avg(CAST(duration_minutes AS DOUBLE)) AS avg_duration,
       count(DISTINCT hcp_id) AS unique_hcps_touched,
       count(*) FILTER (WHERE activity_type = 'Visit') AS total_visits,
       count(*) FILTER (WHERE activity_type = 'Phone Call') AS total_phone_calls,
       count(*) FILTER (WHERE activity_type = 'Virtual Meeting') AS total_virtual_meetings,
       count(*) FILTER (WHERE activity_type = 'Sample Drop') AS total_sample_drops
FROM clean_rep_activity GROUP BY territory_id
