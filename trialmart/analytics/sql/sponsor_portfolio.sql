-- needs: recent_trials, leads, studied_conditions, trial_countries
WITH led AS (FROM leads JOIN recent_trials USING (nct_id))
SELECT s.sponsor_id, s.sponsor_name, count(nct_id) AS led_trials,
       (SELECT count(DISTINCT x.nct_id) FROM trial_sponsors x JOIN recent_trials USING (nct_id)
        WHERE x.sponsor_id = s.sponsor_id AND lead_or_collaborator = 'COLLABORATOR') AS joined_trials,
       coalesce(sum(enrollment_count) FILTER (enrollment_count BETWEEN 1 AND 10000), 0)::BIGINT AS total_enrollment,
       min(start_date) AS first_start, max(start_date) AS last_start,
       (SELECT count(DISTINCT condition_id) FROM led x JOIN studied_conditions USING (nct_id)
        WHERE x.sponsor_id = s.sponsor_id) AS condition_count,
       (SELECT count(DISTINCT country) FROM led x JOIN trial_countries USING (nct_id)
        WHERE x.sponsor_id = s.sponsor_id) AS country_count
FROM sponsors s LEFT JOIN led ON led.sponsor_id = s.sponsor_id
GROUP BY s.sponsor_id, s.sponsor_name
