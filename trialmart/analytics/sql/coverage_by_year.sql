-- needs: leads, studied_conditions
SELECT year(start_date)::INTEGER AS start_year, count(*) AS trial_count, count(phase) AS with_phase,
       count(enrollment_count) AS with_enrollment, count(completion_date) AS with_completion_date,
       count(*) FILTER (nct_id IN (SELECT nct_id FROM leads)) AS with_lead,
       count(*) FILTER (nct_id IN (SELECT nct_id FROM studied_conditions)) AS with_condition,
       count(*) FILTER (nct_id IN (SELECT nct_id FROM locations)) AS with_site
FROM trials GROUP BY 1
