-- needs: recent_trials, trial_countries
WITH hosts AS (
    SELECT nct_id, country, count(*) OVER (PARTITION BY country) AS n
    FROM trial_countries SEMI JOIN recent_trials USING (nct_id)
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_trials,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM hosts a JOIN hosts b ON a.nct_id = b.nct_id AND a.country < b.country
GROUP BY a.country, b.country, a.n, b.n
