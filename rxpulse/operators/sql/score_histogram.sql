WITH st AS (SELECT min(productivity_score) AS lo, max(productivity_score) AS hi FROM rep_scorecard),
w AS (SELECT lo, (hi - lo) / 20 AS w FROM st),
b AS (
    SELECT CASE WHEN w.w = 0 THEN 1 ELSE least(CAST(floor((productivity_score - w.lo) / w.w) AS INTEGER) + 1, 20) END AS bin
    FROM rep_scorecard, w WHERE productivity_score IS NOT NULL
),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
bins AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
SELECT bins.bin, w.lo + (bins.bin - 1) * w.w AS bin_start, w.lo + bins.bin * w.w AS bin_end, CAST(COALESCE(c.n, 0) AS BIGINT) AS rep_count
FROM bins CROSS JOIN w LEFT JOIN c ON bins.bin = c.bin
