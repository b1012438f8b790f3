-- needs: flatten_trials, unnest_sponsors, unnest_conditions, unnest_locations
-- The decoded records that cannot be stored.
SELECT record_id, 'missing_id' AS reason FROM studies ANTI JOIN flatten_trials USING (record_id)
UNION
SELECT record_id, 'too_long' FROM flatten_trials
WHERE length(nct_id) > 20
   OR greatest(length(overall_status), length(phase), length(study_type), length(primary_intervention_type)) > 50
UNION
SELECT record_id, 'too_long' FROM unnest_sponsors WHERE length(sponsor_name) > 500 OR length(sponsor_class) > 50
UNION
SELECT record_id, 'too_long' FROM unnest_conditions WHERE length(condition_name) > 500
UNION
SELECT record_id, 'too_long' FROM unnest_locations
WHERE greatest(length(city), length(state)) > 200 OR length(country) > 100 OR length(status) > 50
