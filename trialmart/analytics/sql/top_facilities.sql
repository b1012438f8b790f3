-- needs: recent_trials
WITH counted AS (
    SELECT country, facility_name, city, count(DISTINCT nct_id) AS trial_count,
           count(DISTINCT nct_id) FILTER (is_active) AS active_trials
    FROM locations JOIN recent_trials USING (nct_id) WHERE facility_name <> '' AND country <> '' GROUP BY ALL
)
SELECT country, (row_number() OVER w)::INTEGER AS facility_rank, * EXCLUDE (country)
FROM counted
WINDOW w AS (PARTITION BY country ORDER BY trial_count DESC, facility_name, city NULLS LAST)
QUALIFY facility_rank <= 10
