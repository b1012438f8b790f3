-- needs: study_fields
SELECT * FROM study_fields WHERE nct_id <> '' QUALIFY record_id = max(record_id) OVER (PARTITION BY nct_id)
