-- needs: recent_trials
SELECT country, count(DISTINCT nct_id) AS trial_count, count(*) AS site_count
FROM locations SEMI JOIN recent_trials USING (nct_id)
WHERE country IS NOT NULL
GROUP BY ALL ORDER BY trial_count DESC, country
