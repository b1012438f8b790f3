-- needs: studied_conditions
WITH spelled AS (
    SELECT *, regexp_extract_all(condition_name, '[\p{L}\p{Nd}]+') AS words,
           upper(array_to_string([w[1] FOR w IN words], '')) AS initials
    FROM conditions
), paired AS (
    SELECT a.condition_id, a.condition_name AS acronym, c.condition_id AS candidate_id, c.condition_name AS candidate,
           (SELECT count(*) FROM studied_conditions x JOIN studied_conditions y USING (nct_id)
            WHERE x.condition_id = a.condition_id AND y.condition_id = c.condition_id) AS shared
    FROM conditions a LEFT JOIN spelled c ON c.initials = a.condition_name
    WHERE regexp_full_match(a.condition_name, '[A-Z]{2,8}')
)
SELECT condition_id, acronym, count(candidate_id) AS candidate_count,
       first(candidate ORDER BY shared DESC, candidate_id) FILTER (shared > 0) AS full_name,
       max(shared) AS shared_trials
FROM paired GROUP BY ALL
