-- needs: recent_trials, studied_conditions
WITH starts AS (
    SELECT condition_id, start_year, count(*) AS n
    FROM recent_trials JOIN studied_conditions USING (nct_id) WHERE start_year <= 2025 GROUP BY ALL
), calendar AS (
    SELECT DISTINCT condition_id, unnest(range(2010, 2026))::INTEGER AS start_year FROM starts
)
SELECT condition_id, sum(n)::BIGINT AS trial_count,
       first(start_year ORDER BY n DESC NULLS LAST, start_year) AS peak_year,
       round(regr_slope(coalesce(n, 0), start_year), 4) + 0 AS slope
FROM calendar LEFT JOIN starts USING (condition_id, start_year) GROUP BY ALL
