-- needs: latest_records
SELECT country, count(DISTINCT nct_id) AS trial_count, count(*) AS site_count
FROM (SELECT nct_id, unnest([site.country FOR site IN sites]) AS country FROM latest_records)
WHERE country IS NOT NULL GROUP BY ALL
