-- needs: study_fields
WITH ranked AS (
    SELECT record_id, phases,
           [p FOR p IN ['PHASE4', 'PHASE3', 'PHASE2', 'PHASE1', 'EARLY_PHASE1', 'NA']
            IF list_contains(phases, p)] AS known
    FROM study_fields
)
SELECT record_id, len(phases)::INTEGER AS listed_phases, coalesce(known[1], phases[1]) AS phase,
       len(known) > 0 AS is_known
FROM ranked
