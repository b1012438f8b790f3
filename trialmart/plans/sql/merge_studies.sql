-- needs: stored_sizes, storable_records as studies
-- needs: table_trials, unnest_sponsors, unnest_conditions, unnest_locations
WITH added (table_name, rows_added) AS (
    SELECT 'trials', count(*) FROM table_trials ANTI JOIN trials USING (nct_id)
    UNION ALL SELECT 'sponsors', count(DISTINCT sponsor_name)
              FROM unnest_sponsors ANTI JOIN sponsors USING (sponsor_name)
    UNION ALL SELECT 'conditions', count(DISTINCT condition_name)
              FROM unnest_conditions ANTI JOIN conditions USING (condition_name)
    UNION ALL SELECT 'locations', count(*) FROM unnest_locations
    UNION ALL SELECT 'trial_sponsors', count(*) FROM (
        SELECT nct_id, sponsor_name, lead_or_collaborator FROM unnest_sponsors
        EXCEPT SELECT nct_id, sponsor_name, lead_or_collaborator FROM trial_sponsors JOIN sponsors USING (sponsor_id))
    UNION ALL SELECT 'trial_conditions', count(*) FROM (
        SELECT nct_id, condition_name FROM unnest_conditions
        EXCEPT SELECT nct_id, condition_name FROM trial_conditions JOIN conditions USING (condition_id))
)
SELECT *, rows_before + rows_added AS rows_after FROM stored_sizes JOIN added USING (table_name)
