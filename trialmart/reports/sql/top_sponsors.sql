-- needs: recent_trials, leads
-- Ratios are rounded half up in whole numbers, because doubles go wrong at halves.
WITH counted AS (
    SELECT sponsor_name, sponsor_class, count(*) AS n, count(*) FILTER (is_completed) AS completed,
           count(*) FILTER (is_completed OR is_terminated) AS ended
    FROM leads JOIN recent_trials USING (nct_id) GROUP BY ALL
)
SELECT sponsor_name, sponsor_class, n AS total_trials, completed AS completed_trials,
       ended - completed AS terminated_trials,
       ((2000 * completed + ended) // (2 * nullif(ended, 0))) / 10::DOUBLE AS completion_rate_pct
FROM counted WHERE n >= 20 ORDER BY n DESC, sponsor_name LIMIT 20
