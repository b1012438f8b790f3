-- needs: flatten_trials
WITH newest AS (
    SELECT * EXCLUDE (record_id) FROM flatten_trials
    QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY record_id DESC) = 1
), changed AS (
    FROM newest EXCEPT FROM trials
)
SELECT c.nct_id, c.overall_status, c.enrollment_count, t.overall_status AS previous_status,
       CASE WHEN t.nct_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM changed c LEFT JOIN trials t ON t.nct_id = c.nct_id
UNION ALL
SELECT nct_id, overall_status, enrollment_count, overall_status, 'unchanged'
FROM trials ANTI JOIN changed USING (nct_id)
