SELECT 'trials' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT nct_id) AS violations FROM trials
UNION ALL SELECT 'sponsors', 'primary_key', count(*) - count(DISTINCT sponsor_id) FROM sponsors
UNION ALL SELECT 'conditions', 'primary_key', count(*) - count(DISTINCT condition_id) FROM conditions
UNION ALL SELECT 'locations', 'primary_key', count(*) - count(DISTINCT location_id) FROM locations
UNION ALL SELECT 'trial_sponsors', 'primary_key', (SELECT count(*) FROM trial_sponsors) - count(*)
          FROM (SELECT DISTINCT * FROM trial_sponsors WHERE COLUMNS(*) IS NOT NULL)
UNION ALL SELECT 'trial_conditions', 'primary_key', (SELECT count(*) FROM trial_conditions) - count(*)
          FROM (SELECT DISTINCT * FROM trial_conditions WHERE COLUMNS(*) IS NOT NULL)
UNION ALL SELECT 'sponsors', 'unique_name', count(*) - count(DISTINCT sponsor_name) FROM sponsors
UNION ALL SELECT 'conditions', 'unique_name', count(*) - count(DISTINCT condition_name) FROM conditions
UNION ALL SELECT 'locations', 'trial_exists', count(nct_id) FROM locations ANTI JOIN trials USING (nct_id)
UNION ALL SELECT 'trial_sponsors', 'trial_exists', count(nct_id)
          FROM trial_sponsors ANTI JOIN trials USING (nct_id)
UNION ALL SELECT 'trial_conditions', 'trial_exists', count(nct_id)
          FROM trial_conditions ANTI JOIN trials USING (nct_id)
UNION ALL SELECT 'trial_sponsors', 'sponsor_exists', count(sponsor_id)
          FROM trial_sponsors ANTI JOIN sponsors USING (sponsor_id)
UNION ALL SELECT 'trial_conditions', 'condition_exists', count(condition_id)
          FROM trial_conditions ANTI JOIN conditions USING (condition_id)
