-- needs: recent_trials, leads
-- Ratios are rounded half up in whole numbers, because doubles go wrong at halves.
WITH presences AS (
    SELECT DISTINCT sponsor_class, nct_id, country
    FROM recent_trials JOIN leads USING (nct_id) JOIN locations USING (nct_id)
    WHERE sponsor_class IS NOT NULL
), counted AS (
    SELECT sponsor_class, count(DISTINCT country) AS countries, count(DISTINCT nct_id) AS n, count(country) AS pairs
    FROM presences GROUP BY ALL
)
SELECT sponsor_class, countries AS countries_reached, n AS trials_with_locations,
       ((200 * pairs + n) // (2 * nullif(n, 0))) / 100::DOUBLE AS avg_countries_per_trial
FROM counted ORDER BY n DESC, sponsor_class
