-- needs: studied_conditions
WITH needed AS (
    SELECT greatest(3, count(DISTINCT nct_id) / 5000) FROM studied_conditions
), links AS (
    SELECT nct_id, condition_id FROM studied_conditions
    QUALIFY count(*) OVER (PARTITION BY condition_id) >= (FROM needed)
), pairs AS (
    SELECT nct_id, [a.condition_id, b.condition_id] AS bundle FROM links a JOIN links b USING (nct_id)
    WHERE a.condition_id < b.condition_id QUALIFY count(*) OVER (PARTITION BY bundle) >= (FROM needed)
), triples AS (
    SELECT nct_id, list_append(bundle, condition_id) AS bundle FROM pairs JOIN links USING (nct_id)
    WHERE condition_id > pairs.bundle[2]
), quadruples AS (
    SELECT nct_id, list_append(bundle, condition_id) AS bundle FROM triples JOIN links USING (nct_id)
    WHERE condition_id > triples.bundle[3]
)
SELECT array_to_string(bundle, ',') AS condition_ids, len(bundle)::INTEGER AS bundle_size, count(*) AS trial_count
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY bundle HAVING count(*) >= (FROM needed)
