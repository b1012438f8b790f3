-- needs: study_fields, standardize_dates, resolve_phase, primary_intervention
WITH dates AS (
    SELECT record_id, max(parsed_date) FILTER (date_field = 'start') AS start_date,
           max(parsed_date) FILTER (date_field = 'completion') AS completion_date,
           max(parsed_date) FILTER (date_field = 'primary_completion') AS primary_completion_date
    FROM standardize_dates GROUP BY ALL
)
SELECT record_id, nct_id, brief_title, official_title, overall_status, phase, study_type, enrollment_count,
       start_date, completion_date, primary_completion_date, why_stopped,
       coalesce(has_results, false) AS has_results, primary_intervention_type, primary_intervention_name
FROM study_fields
JOIN dates USING (record_id) JOIN resolve_phase USING (record_id) JOIN primary_intervention USING (record_id)
WHERE nct_id <> ''
