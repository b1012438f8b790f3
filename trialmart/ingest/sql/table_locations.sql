-- needs: unnest_locations
SELECT row_number() OVER (ORDER BY record_id, position) AS location_id, * EXCLUDE (record_id, position)
FROM unnest_locations
