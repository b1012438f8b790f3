-- needs: table_trials, unnest_sponsors, unnest_conditions, unnest_locations
-- How many rows the records in `studies` give each of the six tables.
SELECT 'trials' AS table_name, count(*) AS row_count FROM table_trials
UNION ALL SELECT 'sponsors', count(DISTINCT sponsor_name) FROM unnest_sponsors
UNION ALL SELECT 'conditions', count(DISTINCT condition_name) FROM unnest_conditions
UNION ALL SELECT 'locations', count(*) FROM unnest_locations
UNION ALL SELECT 'trial_sponsors', count(DISTINCT (nct_id, sponsor_name, lead_or_collaborator)) FROM unnest_sponsors
UNION ALL SELECT 'trial_conditions', count(DISTINCT (nct_id, condition_name)) FROM unnest_conditions
