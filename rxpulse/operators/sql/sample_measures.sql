SELECT rep_id,
       CAST(COALESCE(sum(samples_left) FILTER (WHERE activity_type = 'Sample Drop'), 0) AS BIGINT) AS total_samples_distributed,
       CASE WHEN count(*) FILTER (WHERE activity_type = 'Sample Drop') = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE activity_type = 'Sample Drop' AND outcome = 'Positive') AS DOUBLE)
                 / count(*) FILTER (WHERE activity_type = 'Sample Drop') END AS positive_sample_outcome_rate
FROM clean_rep_activity GROUP BY rep_id
