-- needs: recent_trials, leads, studied_conditions
WITH shares AS (
    SELECT condition_id, sponsor_id, count(*) AS trial_count,
           count(*) / sum(count(*)) OVER (PARTITION BY condition_id) AS share
    FROM recent_trials JOIN leads USING (nct_id) JOIN studied_conditions USING (nct_id)
    GROUP BY condition_id, sponsor_id
)
SELECT condition_id,
       (row_number() OVER (PARTITION BY condition_id ORDER BY trial_count DESC, sponsor_id))::INTEGER AS sponsor_rank,
       sponsor_id, trial_count, share, sum(share * share) OVER (PARTITION BY condition_id) AS concentration
FROM shares QUALIFY sponsor_rank <= 3
