-- Each trial id with its stored lead sponsors.
SELECT DISTINCT nct_id, sponsor_id, sponsor_name, sponsor_class
FROM trial_sponsors JOIN sponsors USING (sponsor_id)
WHERE lead_or_collaborator = 'LEAD'
