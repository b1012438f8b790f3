-- needs: recent_trials, leads
-- Ratios are rounded half up in whole numbers, because doubles go wrong at halves.
WITH counted AS (
    SELECT sponsor_class, year(coalesce(primary_completion_date, completion_date))::INTEGER AS end_year,
           count(DISTINCT nct_id) AS completed_trials, count(DISTINCT nct_id) FILTER (has_results) AS with_results
    FROM recent_trials JOIN leads USING (nct_id)
    WHERE is_completed AND sponsor_class IS NOT NULL AND end_year IS NOT NULL GROUP BY ALL
)
SELECT *,
       ((2000 * with_results + completed_trials) // (2 * nullif(completed_trials, 0))) / 10::DOUBLE AS reporting_pct
FROM counted
