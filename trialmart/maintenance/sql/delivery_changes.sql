-- needs: flatten_trials, unnest_sponsors, unnest_conditions, unnest_locations
WITH newest AS (
    FROM flatten_trials SEMI JOIN trials USING (nct_id) QUALIFY record_id = max(record_id) OVER (PARTITION BY nct_id)
), old_fields AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trials)
    UNPIVOT INCLUDE NULLS (old_value FOR item IN (COLUMNS(* EXCLUDE nct_id)))
), new_fields AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM newest)
    UNPIVOT INCLUDE NULLS (new_value FOR item IN (COLUMNS(* EXCLUDE nct_id)))
), stored (nct_id, item, member) AS (
    FROM (
        SELECT nct_id, lower(lead_or_collaborator), sponsor_name FROM trial_sponsors JOIN sponsors USING (sponsor_id)
        WHERE lead_or_collaborator IN ('LEAD', 'COLLABORATOR')
        UNION SELECT nct_id, 'condition', condition_name FROM trial_conditions JOIN conditions USING (condition_id)
        UNION SELECT nct_id, 'site', concat(facility_name, '|', city, '|', state, '|', country) FROM locations
    ) SEMI JOIN newest USING (nct_id)
), delivered (nct_id, item, member) AS (
    SELECT * EXCLUDE record_id FROM (
        SELECT record_id, nct_id, lower(lead_or_collaborator), sponsor_name FROM unnest_sponsors
        UNION SELECT record_id, nct_id, 'condition', condition_name FROM unnest_conditions
        UNION SELECT record_id, nct_id, 'site', concat(facility_name, '|', city, '|', state, '|', country)
              FROM unnest_locations
    ) SEMI JOIN newest USING (record_id)
)
SELECT nct_id, item, old_value, new_value FROM old_fields JOIN new_fields USING (nct_id, item)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL SELECT nct_id, item, member, NULL FROM (FROM stored EXCEPT FROM delivered)
UNION ALL SELECT nct_id, item, NULL, member FROM (FROM delivered EXCEPT FROM stored)
