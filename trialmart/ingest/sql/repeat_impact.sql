-- needs: study_fields, unnest_sponsors, unnest_conditions, unnest_locations
WITH repeated AS (
    SELECT nct_id, count(*) AS record_count, min(record_id) AS first_record,
           first(overall_status ORDER BY record_id) AS first_status,
           last(overall_status ORDER BY record_id) AS last_status
    FROM study_fields WHERE nct_id <> '' GROUP BY nct_id HAVING count(*) > 1
), brought AS (
    SELECT nct_id, min(record_id) AS record_id FROM unnest_conditions GROUP BY nct_id, condition_name
)
SELECT nct_id, record_count, first_status, last_status,
       (SELECT count(DISTINCT sponsor_name) FROM unnest_sponsors s
        WHERE s.nct_id = r.nct_id AND lead_or_collaborator = 'LEAD') AS lead_count,
       (SELECT count(*) FROM brought b WHERE b.nct_id = r.nct_id AND record_id > first_record) AS extra_conditions,
       (SELECT count(*) FROM unnest_locations l WHERE l.nct_id = r.nct_id AND record_id > first_record) AS extra_sites
FROM repeated r
