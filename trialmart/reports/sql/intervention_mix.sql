-- needs: recent_trials
-- Ratios are rounded half up in whole numbers, because doubles go wrong at halves.
WITH counted AS (
    SELECT primary_intervention_type AS stored_type, count(*) AS n, (SELECT count(*) FROM recent_trials) AS total
    FROM recent_trials GROUP BY stored_type
)
SELECT coalesce(stored_type, 'UNKNOWN') AS intervention_type, n AS trial_count,
       ((2000 * n + total) // (2 * nullif(total, 0))) / 10::DOUBLE AS percentage
FROM counted ORDER BY n DESC, stored_type NULLS LAST
