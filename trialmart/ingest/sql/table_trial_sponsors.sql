-- needs: unnest_sponsors, table_sponsors
SELECT DISTINCT nct_id, sponsor_id, lead_or_collaborator
FROM unnest_sponsors JOIN table_sponsors USING (sponsor_name)
