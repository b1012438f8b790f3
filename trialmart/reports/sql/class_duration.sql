-- needs: recent_trials, leads
-- Ratios are rounded half up in whole numbers, because doubles go wrong at halves.
WITH summed AS (
    SELECT sponsor_class, count(*) AS n, sum(completion_date - start_date) AS day_count
    FROM leads JOIN recent_trials USING (nct_id)
    WHERE is_completed AND completion_date > start_date AND sponsor_class IS NOT NULL GROUP BY ALL
)
SELECT sponsor_class, n AS completed_trial_count,
       ((2 * day_count + n) // (2 * nullif(n, 0)))::BIGINT AS avg_duration_days,
       ((20 * day_count + 365 * n) // (2 * nullif(365 * n, 0))) / 10::DOUBLE AS avg_duration_years
FROM summed ORDER BY n DESC, sponsor_class
