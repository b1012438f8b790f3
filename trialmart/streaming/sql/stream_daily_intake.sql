-- needs: study_fields
WITH downloads AS (
    SELECT nullif(nct_id, '') AS id, timezone('UTC', fetched_at)::DATE AS fetch_day,
           fetched_at = min(fetched_at) OVER (PARTITION BY nct_id) AS is_first
    FROM study_fields WHERE fetched_at IS NOT NULL
)
SELECT fetch_day, count(*) AS record_count, count(*) - count(id) AS missing_id,
       count(DISTINCT id) AS distinct_trials, count(DISTINCT id) FILTER (is_first) AS new_trials
FROM downloads GROUP BY ALL
