-- needs: loadable_studies as studies, study_fields
-- needs: table_trial_sponsors, table_trial_conditions, unnest_locations
SELECT nct_id, overall_status, CASE WHEN states_results THEN has_results ELSE false END AS has_results,
       (SELECT count(*) FROM table_trial_sponsors x WHERE x.nct_id = f.nct_id) AS sponsor_links,
       (SELECT count(*) FROM table_trial_conditions x WHERE x.nct_id = f.nct_id) AS condition_links,
       (SELECT count(*) FROM unnest_locations x WHERE x.nct_id = f.nct_id) AS site_rows
FROM study_fields f JOIN studies USING (record_id)
QUALIFY record_id = min(record_id) OVER (PARTITION BY nct_id)
