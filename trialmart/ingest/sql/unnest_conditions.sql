-- needs: study_fields
SELECT record_id, generate_subscripts(kept, 1)::INTEGER AS position, nct_id, unnest(kept) AS condition_name
FROM (SELECT record_id, nct_id, [c FOR c IN condition_list IF c <> ''] AS kept FROM study_fields)
WHERE nct_id <> ''
