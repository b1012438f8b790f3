-- needs: recent_trials, collaborations
-- Ratios are rounded half up in whole numbers, because doubles go wrong at halves.
WITH counted AS (
    SELECT lead_id, collaborator_id, count(*) AS shared_trials, min(start_date) AS first_start,
           count(*) FILTER (is_completed) AS completed_trials, count(*) FILTER (is_terminated) AS terminated_trials,
           count(*) FILTER (is_completed OR is_terminated) AS ended
    FROM collaborations JOIN recent_trials USING (nct_id) GROUP BY ALL
)
SELECT * EXCLUDE (ended),
       ((2000 * completed_trials + ended) // (2 * nullif(ended, 0))) / 10::DOUBLE AS completion_rate_pct
FROM counted
