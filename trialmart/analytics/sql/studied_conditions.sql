-- The links whose trial and condition are both stored.
SELECT DISTINCT nct_id, condition_id, condition_name
FROM trial_conditions JOIN conditions USING (condition_id) SEMI JOIN trials USING (nct_id)
