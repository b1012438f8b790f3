-- needs: recent_trials
SELECT condition_name, count(*) AS trial_count, count(*) FILTER (phase = 'PHASE3') AS phase3_count,
       count(*) FILTER (is_completed) AS completed_count
FROM recent_trials JOIN (SELECT DISTINCT * FROM trial_conditions) USING (nct_id)
JOIN conditions USING (condition_id)
GROUP BY ALL ORDER BY trial_count DESC, condition_name LIMIT 25
