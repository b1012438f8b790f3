-- needs: listed_pages, page_elements, well_formed_studies as studies, record_faults
SELECT file_name, 0 AS study_no, 'bad_page' AS reason FROM listed_pages WHERE elements IS NULL
UNION ALL
SELECT file_name, study_no, 'malformed' FROM page_elements ANTI JOIN studies USING (record_id)
UNION ALL
SELECT file_name, study_no, reason FROM page_elements JOIN record_faults USING (record_id)
