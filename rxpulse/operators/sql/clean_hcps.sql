SELECT hcp_id, first_name, last_name,
       COALESCE(specialty, 'General Practice') AS specialty,
       COALESCE(tier, 'Tier 3') AS tier,
       CAST(CASE WHEN years_experience < 0 THEN 0 WHEN years_experience > 60 THEN 60 ELSE years_experience END AS INTEGER)
           AS years_experience,
       hospital_affiliation, city, state, territory_id, npi_number
FROM hcp_master
QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY line_no) = 1
