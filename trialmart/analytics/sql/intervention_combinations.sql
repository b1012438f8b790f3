-- needs: study_fields
WITH entries AS (
    SELECT nct_id, overall_status, unnest(interventions) AS entry
    FROM (FROM study_fields WHERE nct_id <> '' QUALIFY record_id = min(record_id) OVER (PARTITION BY nct_id))
), treatments AS (
    SELECT DISTINCT nct_id, overall_status,
           lower(regexp_replace(entry.name, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'))
               AS treatment
    FROM entries WHERE treatment <> ''
)
SELECT a.treatment AS treatment_a, b.treatment AS treatment_b, count(*) AS trial_count,
       count(*) FILTER (a.overall_status = 'TERMINATED') AS terminated_trials
FROM treatments a JOIN treatments b ON a.nct_id = b.nct_id AND a.treatment < b.treatment
GROUP BY ALL HAVING count(*) >= 2
