-- needs: study_fields
SELECT record_id, interventions[1].type AS primary_intervention_type,
       interventions[1].name AS primary_intervention_name,
       greatest(len(interventions) - 1, 0)::INTEGER AS other_interventions
FROM study_fields
