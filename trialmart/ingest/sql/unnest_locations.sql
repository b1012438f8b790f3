-- needs: study_fields
WITH entries AS (
    SELECT record_id, generate_subscripts(kept, 1)::INTEGER AS position, nct_id, unnest(kept) AS site
    FROM (SELECT record_id, nct_id, [s FOR s IN sites IF s IS NOT NULL] AS kept FROM study_fields)
    WHERE nct_id <> ''
)
SELECT record_id, position, nct_id, site.facility AS facility_name, site.city, site.state, site.country, site.status
FROM entries
