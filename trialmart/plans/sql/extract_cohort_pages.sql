-- needs: cohort_records
SELECT printf('page_%04d.json', place // 1000 + 1) AS file_name, (place % 1000 + 1)::INTEGER AS study_no,
       nct_id, brief_title, len(sites)::INTEGER AS site_entries
FROM (SELECT *, row_number() OVER (ORDER BY record_id) - 1 AS place FROM cohort_records)
