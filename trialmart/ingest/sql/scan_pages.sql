-- needs: page_elements
SELECT file_name, study_no, record_id AS arrival_no,
       json_extract_string(element, '$.protocolSection.identificationModule.nctId') AS nct_id
FROM page_elements
