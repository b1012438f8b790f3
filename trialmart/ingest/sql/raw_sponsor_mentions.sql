-- needs: study_fields
-- Every lead and collaborator entry, with its name before and after cleaning.
WITH entries AS (
    SELECT record_id, nct_id, 0 AS place, lead_sponsor AS sponsor, 'LEAD' AS role FROM study_fields
    UNION ALL
    SELECT record_id, nct_id, generate_subscripts(collaborators, 1), unnest(collaborators), 'COLLABORATOR'
    FROM study_fields
)
SELECT record_id, nct_id, place, role, sponsor.name AS raw_name, sponsor.class AS sponsor_class,
       rtrim(regexp_replace(sponsor.name, '^[\t-\r\x1c-\x1f\x{85}\p{Z}]+|[\t-\r\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'),
             '.,;') AS sponsor_name
FROM entries
