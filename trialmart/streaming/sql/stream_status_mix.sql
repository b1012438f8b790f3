-- needs: latest_records
-- Ratios are rounded half up in whole numbers, because doubles go wrong at halves.
WITH counted AS (
    SELECT overall_status, count(*) AS n, (SELECT count(*) FROM latest_records) AS total
    FROM latest_records GROUP BY overall_status
)
SELECT overall_status, n AS trial_count, ((2000 * n + total) // (2 * nullif(total, 0))) / 10::DOUBLE AS percentage
FROM counted
