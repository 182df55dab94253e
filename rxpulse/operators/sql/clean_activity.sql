SELECT rep_id, rep_name, territory_id, hcp_id, activity_type, activity_date,
       CAST(CASE WHEN duration_minutes < 0 THEN 0 WHEN duration_minutes > 480 THEN 480 ELSE duration_minutes END AS INTEGER)
           AS duration_minutes,
       CAST(CASE WHEN samples_left < 0 THEN 0 ELSE samples_left END AS INTEGER) AS samples_left,
       outcome, line_no
FROM (
    SELECT rep_id, rep_name, territory_id, hcp_id, activity_type,
           CASE WHEN regexp_full_match(activity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(activity_date, '%Y-%m-%d') AS DATE) END AS activity_date,
           duration_minutes, samples_left, outcome, line_no
    FROM (
        SELECT rep_id, rep_name, territory_id, hcp_id, activity_type, activity_date,
               duration_minutes, samples_left, outcome, min(line_no) AS line_no
        FROM rep_activity
        GROUP BY rep_id, rep_name, territory_id, hcp_id, activity_type, activity_date,
                 duration_minutes, samples_left, outcome
    ) g
) p
WHERE activity_date IS NOT NULL AND rep_id IS NOT NULL
