-- Each stored trial with every pair of a stored lead and a different stored collaborator.
WITH links AS (FROM trial_sponsors SEMI JOIN sponsors USING (sponsor_id))
SELECT DISTINCT nct_id, l.sponsor_id AS lead_id, c.sponsor_id AS collaborator_id
FROM trials JOIN links l USING (nct_id) JOIN links c USING (nct_id)
WHERE l.lead_or_collaborator = 'LEAD' AND c.lead_or_collaborator = 'COLLABORATOR' AND l.sponsor_id <> c.sponsor_id
