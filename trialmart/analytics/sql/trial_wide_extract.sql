-- needs: leads, studied_conditions
SELECT nct_id, overall_status, phase, start_date, sponsor_name AS lead_name, sponsor_class AS lead_class,
       (SELECT count(DISTINCT sponsor_id) FROM trial_sponsors x JOIN sponsors USING (sponsor_id)
        WHERE x.nct_id = t.nct_id AND lead_or_collaborator = 'COLLABORATOR') AS collaborator_count,
       (SELECT string_agg(condition_name, '|' ORDER BY condition_name) FROM studied_conditions x
        WHERE x.nct_id = t.nct_id) AS condition_names,
       (SELECT count(*) FROM locations x WHERE x.nct_id = t.nct_id) AS site_count,
       (SELECT count(DISTINCT country) FROM locations x WHERE x.nct_id = t.nct_id) AS country_count
FROM trials t
LEFT JOIN (FROM leads QUALIFY sponsor_id = min(sponsor_id) OVER (PARTITION BY nct_id)) USING (nct_id)
