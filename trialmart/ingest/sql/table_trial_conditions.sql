-- needs: unnest_conditions, table_conditions
SELECT DISTINCT nct_id, condition_id FROM unnest_conditions JOIN table_conditions USING (condition_name)
