-- needs: cohort_records
SELECT record_id, nct_id, matched_condition FROM cohort_records WHERE overall_status = 'COMPLETED'
