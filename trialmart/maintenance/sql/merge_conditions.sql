-- needs: table_conditions as mentioned
SELECT condition_id, condition_name, false AS is_new FROM conditions
UNION ALL
SELECT (SELECT coalesce(max(condition_id), 0) FROM conditions) + row_number() OVER (ORDER BY condition_id),
       condition_name, true
FROM mentioned ANTI JOIN conditions USING (condition_name)
