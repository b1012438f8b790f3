-- needs: unnest_sponsors
SELECT row_number() OVER (ORDER BY record_id, position) AS sponsor_id, sponsor_name, sponsor_class
FROM (FROM unnest_sponsors QUALIFY row_number() OVER (PARTITION BY sponsor_name ORDER BY record_id, position) = 1)
