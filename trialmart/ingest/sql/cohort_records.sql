-- needs: study_fields
-- The records of phase 2 and 3 cancer studies.
SELECT *, [c FOR c IN condition_list IF contains(lower(c), 'cancer')][1] AS matched_condition
FROM study_fields
WHERE matched_condition IS NOT NULL AND list_has_any(phases, ['PHASE2', 'PHASE3'])
