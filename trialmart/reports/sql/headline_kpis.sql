-- needs: recent_trials
-- Ratios are rounded half up in whole numbers, because doubles go wrong at halves.
WITH enrolled AS (
    SELECT sum(enrollment_count) AS people, count(*) AS n
    FROM recent_trials WHERE enrollment_count BETWEEN 1 AND 10000
)
SELECT count(*) AS total_trials,
       count(*) FILTER (is_completed) AS completed_trials,
       count(*) FILTER (is_active) AS active_trials,
       count(*) FILTER (is_terminated) AS terminated_trials,
       (SELECT ((2 * people + n) // (2 * nullif(n, 0)))::BIGINT FROM enrolled) AS avg_enrollment
FROM recent_trials
