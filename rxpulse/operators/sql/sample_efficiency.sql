SELECT rep_id, rep_name, territory_id,
       count(*) AS sample_drop_events,
       CAST(sum(samples_left) AS BIGINT) AS total_samples_distributed,
       CAST(round(avg(CAST(samples_left AS DECIMAL(30,4))), 2) AS DOUBLE) AS avg_samples_per_drop,
       CAST(round(CAST(count(*) FILTER (WHERE outcome = 'Positive') AS DECIMAL(30,4)) * 100 / CAST(count(*) AS DECIMAL(30,4)), 2) AS DOUBLE)
           AS positive_sample_outcome_rate_pct
FROM clean_rep_activity
WHERE activity_type = 'Sample Drop'
GROUP BY rep_id, rep_name, territory_id
