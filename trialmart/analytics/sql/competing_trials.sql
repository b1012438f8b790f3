-- needs: studied_conditions, trial_countries
WITH markets AS (
    SELECT nct_id, condition_id, country, overall_status, start_date, completion_date
    FROM trials JOIN studied_conditions USING (nct_id) JOIN trial_countries USING (nct_id)
    WHERE completion_date > start_date
)
SELECT a.nct_id, condition_id, country, count(*) - 1 AS competitors
FROM markets a JOIN markets b USING (condition_id, country)
WHERE a.overall_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'NOT_YET_RECRUITING')
  AND b.start_date <= a.completion_date AND a.start_date <= b.completion_date
GROUP BY ALL
