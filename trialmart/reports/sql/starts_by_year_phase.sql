-- needs: recent_trials
SELECT start_year, phase, count(*) AS trial_count
FROM recent_trials WHERE start_year <= 2025
GROUP BY ALL ORDER BY ALL NULLS LAST
