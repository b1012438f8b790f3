-- needs: cohort_records
SELECT (SELECT count(*) FROM studies) AS total_records, count(*) AS matching_records,
       count(DISTINCT nullif(nct_id, '')) AS matching_trials
FROM cohort_records
