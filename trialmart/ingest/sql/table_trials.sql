-- needs: flatten_trials
SELECT * EXCLUDE (record_id) FROM flatten_trials
QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY record_id) = 1
