-- needs: trial_countries
WITH periods AS (
    SELECT country, date_trunc('month', start_date) AS first_month,
           date_trunc('month', completion_date) AS last_month,
           unnest(range(DATE '2010-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM trials JOIN trial_countries USING (nct_id) WHERE completion_date > start_date
)
SELECT country, month_start, count(*) FILTER (month_start BETWEEN first_month AND last_month) AS running_trials,
       count(*) FILTER (month_start = first_month) AS started_trials,
       count(*) FILTER (month_start = last_month) AS ended_trials
FROM periods GROUP BY ALL
