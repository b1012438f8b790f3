-- needs: leads
WITH led AS (FROM trials JOIN leads USING (nct_id) WHERE primary_intervention_name <> '')
SELECT a.nct_id, a.sponsor_id, b.nct_id AS next_nct_id, (b.start_date - a.completion_date)::INTEGER AS gap_days
FROM led a
LEFT JOIN (FROM led WHERE phase = 'PHASE3') b
       ON b.sponsor_id = a.sponsor_id AND b.primary_intervention_name = a.primary_intervention_name
      AND b.start_date >= a.completion_date
WHERE a.phase = 'PHASE2' AND a.overall_status = 'COMPLETED' AND a.completion_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.nct_id, a.sponsor_id ORDER BY b.start_date, b.nct_id) = 1
