-- needs: stored_sizes
WITH gone_trials AS (
    SELECT nct_id FROM trials WHERE nct_id IN (SELECT entity_key FROM removals WHERE entity = 'trial')
), gone_sponsors AS (
    SELECT sponsor_id FROM sponsors WHERE sponsor_name IN (SELECT entity_key FROM removals WHERE entity = 'sponsor')
), gone_conditions AS (
    SELECT condition_id FROM conditions
    WHERE condition_name IN (SELECT entity_key FROM removals WHERE entity = 'condition')
), deleted (table_name, rows_deleted) AS (
    SELECT 'trials', count(*) FROM gone_trials
    UNION ALL SELECT 'sponsors', count(*) FROM gone_sponsors
    UNION ALL SELECT 'conditions', count(*) FROM gone_conditions
    UNION ALL SELECT 'locations', count(*) FROM locations WHERE nct_id IN (FROM gone_trials)
    UNION ALL SELECT 'trial_sponsors', count(*) FROM trial_sponsors
              WHERE nct_id IN (FROM gone_trials) OR sponsor_id IN (FROM gone_sponsors)
    UNION ALL SELECT 'trial_conditions', count(*) FROM trial_conditions
              WHERE nct_id IN (FROM gone_trials) OR condition_id IN (FROM gone_conditions)
)
SELECT *, rows_before - rows_deleted AS rows_after FROM stored_sizes JOIN deleted USING (table_name)
