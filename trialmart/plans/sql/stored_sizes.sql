-- The number of rows in each of the six tables.
SELECT 'trials' AS table_name, count(*) AS rows_before FROM trials
UNION ALL SELECT 'sponsors', count(*) FROM sponsors
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'trial_sponsors', count(*) FROM trial_sponsors
UNION ALL SELECT 'trial_conditions', count(*) FROM trial_conditions
