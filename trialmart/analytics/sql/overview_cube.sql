-- needs: recent_trials, trial_countries
SELECT ['ypc', 'yp', 'yc', 'y', 'pc', 'p', 'c', 'all'][grouping(start_year, phase, country) + 1] AS grain,
       start_year, phase, country, count(DISTINCT nct_id) AS trial_count,
       count(DISTINCT nct_id) FILTER (is_completed) AS completed_trials,
       count(DISTINCT nct_id) FILTER (is_terminated) AS terminated_trials
FROM recent_trials LEFT JOIN trial_countries USING (nct_id)
GROUP BY CUBE (start_year, phase, country) HAVING count(*) > 0
