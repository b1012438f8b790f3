-- needs: unnest_conditions
SELECT row_number() OVER (ORDER BY min((record_id, position))) AS condition_id, condition_name
FROM unnest_conditions GROUP BY condition_name
