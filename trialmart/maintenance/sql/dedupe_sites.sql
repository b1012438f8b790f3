SELECT min(location_id) AS location_id, nct_id, facility_name, city, state, country,
       last(status ORDER BY location_id) AS status, count(*) AS copies
FROM locations GROUP BY ALL
