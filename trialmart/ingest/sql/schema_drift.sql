-- needs: page_elements
WITH objects AS (
    SELECT file_name, '' AS prefix, element AS document FROM page_elements
    UNION ALL
    SELECT file_name, 'protocolSection.', json_extract(element, '$.protocolSection') FROM page_elements
), members AS (
    SELECT file_name, prefix, document, unnest(json_keys(document)) AS name
    FROM objects WHERE json_type(document) = 'OBJECT'
), typed AS (
    SELECT file_name, prefix || name AS key_path,
           json_type(document, '/' || replace(replace(name, '~', '~0'), '/', '~1')) AS kind
    FROM members
)
SELECT key_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS study_count, min(file_name) AS first_file,
       key_path IN ('hasResults', 'protocolSection', 'protocolSection.identificationModule',
                    'protocolSection.statusModule', 'protocolSection.designModule',
                    'protocolSection.armsInterventionsModule', 'protocolSection.sponsorCollaboratorsModule',
                    'protocolSection.conditionsModule', 'protocolSection.contactsLocationsModule') AS in_schema
FROM typed GROUP BY 1, 2
