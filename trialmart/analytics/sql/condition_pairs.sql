-- needs: recent_trials, studied_conditions
WITH links AS (
    SELECT nct_id, condition_id, count(*) OVER (PARTITION BY condition_id) AS n
    FROM studied_conditions SEMI JOIN recent_trials USING (nct_id)
)
SELECT a.condition_id AS condition_id_a, b.condition_id AS condition_id_b, count(*) AS shared_trials,
       a.n AS trials_a, b.n AS trials_b, count(*) * (SELECT count(DISTINCT nct_id) FROM links) / (a.n * b.n) AS lift
FROM links a JOIN links b ON a.nct_id = b.nct_id AND a.condition_id < b.condition_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
