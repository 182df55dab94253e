WITH t AS (SELECT * FROM rep_scorecard ORDER BY productivity_score DESC NULLS LAST, rep_id LIMIT 5),
b AS (SELECT * FROM rep_scorecard ORDER BY productivity_score ASC NULLS LAST, rep_id LIMIT 5),
tm AS (
    SELECT avg(total_activities) a, avg(unique_hcps_covered) h, avg(total_visits) v, avg(positive_outcome_rate) p,
           avg(avg_duration) d, avg(productivity_score) s FROM t
),
bm AS (
    SELECT avg(total_activities) a, avg(unique_hcps_covered) h, avg(total_visits) v, avg(positive_outcome_rate) p,
           avg(avg_duration) d, avg(productivity_score) s FROM b
),
pairs AS (
    SELECT 'Avg Activities' AS metric, tm.a AS tv, bm.a AS bv FROM tm, bm
    UNION ALL SELECT 'Avg HCPs Covered', tm.h, bm.h FROM tm, bm
    UNION ALL SELECT 'Avg Visits', tm.v, bm.v FROM tm, bm
    UNION ALL SELECT 'Positive Outcome Rate', tm.p, bm.p FROM tm, bm
    UNION ALL SELECT 'Avg Duration (min)', tm.d, bm.d FROM tm, bm
    UNION ALL SELECT 'Productivity Score', tm.s, bm.s FROM tm, bm
)
SELECT metric, round(tv, 2) AS top_avg, round(bv, 2) AS bottom_avg, round(tv - bv, 2) AS difference FROM pairs
