SELECT count(*) AS total_reps, round(avg(productivity_score), 2) AS avg_productivity_score,
       count(*) FILTER (WHERE performance_tier = 'Top Performer') AS top_performer_count,
       count(*) FILTER (WHERE performance_tier = 'Underperformer') AS underperformer_count,
       round(avg(CAST(unique_hcps_covered AS DOUBLE)), 1) AS avg_hcp_coverage
FROM rep_scorecard
