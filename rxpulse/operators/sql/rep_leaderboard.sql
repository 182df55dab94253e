SELECT CAST(row_number() OVER (ORDER BY productivity_score DESC NULLS LAST, rep_id) AS INTEGER) AS position,
       rep_id, rep_name, territory_id, productivity_score, performance_tier
FROM rep_scorecard
ORDER BY productivity_score DESC NULLS LAST, rep_id
LIMIT 10
