-- needs: recent_trials
SELECT state, count(DISTINCT nct_id) AS trial_count, count(*) AS site_count
FROM locations SEMI JOIN recent_trials USING (nct_id)
WHERE country = 'United States' AND state IS NOT NULL
GROUP BY ALL ORDER BY trial_count DESC, state
