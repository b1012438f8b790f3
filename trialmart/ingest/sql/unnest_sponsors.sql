-- needs: raw_sponsor_mentions
SELECT record_id, (row_number() OVER (PARTITION BY record_id ORDER BY place))::INTEGER AS position,
       nct_id, sponsor_name, sponsor_class, role AS lead_or_collaborator
FROM raw_sponsor_mentions WHERE nct_id <> '' AND sponsor_name <> ''
