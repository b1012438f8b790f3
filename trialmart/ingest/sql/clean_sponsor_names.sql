-- needs: raw_sponsor_mentions
SELECT raw_name, sponsor_name, count(*) FILTER (role = 'LEAD') AS lead_mentions,
       count(*) FILTER (role = 'COLLABORATOR') AS collaborator_mentions
FROM raw_sponsor_mentions WHERE raw_name <> '' GROUP BY ALL
