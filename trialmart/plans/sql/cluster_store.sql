WITH placed (table_name, lookup_value, place) AS (
    SELECT 'trials', start_date::VARCHAR, row_number() OVER (ORDER BY start_date) FROM trials
    UNION ALL SELECT 'sponsors', sponsor_id::VARCHAR, row_number() OVER (ORDER BY sponsor_id) FROM sponsors
    UNION ALL SELECT 'conditions', condition_id::VARCHAR, row_number() OVER (ORDER BY condition_id) FROM conditions
    UNION ALL SELECT 'locations', country, row_number() OVER (ORDER BY country) FROM locations
    UNION ALL SELECT 'trial_sponsors', nct_id, row_number() OVER (ORDER BY nct_id) FROM trial_sponsors
    UNION ALL SELECT 'trial_conditions', nct_id, row_number() OVER (ORDER BY nct_id) FROM trial_conditions
)
SELECT table_name, lookup_value, count(*) AS row_count,
       ((min(place) - 1) // 50000 + 1)::INTEGER AS first_file, ((max(place) - 1) // 50000 + 1)::INTEGER AS last_file
FROM placed GROUP BY ALL
