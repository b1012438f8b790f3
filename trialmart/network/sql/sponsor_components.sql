-- needs: collaborations
-- Follows every chain from every sponsor to higher ids, so it suits small tables only.
WITH RECURSIVE edges (src, dst) AS (
    SELECT * FROM (SELECT lead_id, collaborator_id FROM collaborations
                   UNION SELECT collaborator_id, lead_id FROM collaborations)
), reached (origin, sponsor_id) AS (
    SELECT sponsor_id, sponsor_id FROM sponsors
    UNION
    SELECT origin, dst FROM reached JOIN edges ON src = sponsor_id WHERE dst > origin
)
SELECT sponsor_id, (SELECT count(*) FROM edges WHERE src = sponsor_id) AS partner_count,
       min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reached GROUP BY sponsor_id
