SELECT campaign_id, campaign_name, drug_name, channel,
       CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date,
       CAST(CASE WHEN budget < 0 THEN 0 ELSE budget END AS DECIMAL(14,2)) AS budget,
       hcps_targeted,
       least(hcps_reached, hcps_targeted) AS hcps_reached,
       prescriptions_before, prescriptions_after, revenue_before, revenue_after
FROM promotion_campaigns
