-- needs: recent_trials
WITH starts AS (SELECT start_year, primary_intervention_type AS kind FROM recent_trials WHERE start_year <= 2025)
SELECT start_year,
       count(*) FILTER (kind = 'DRUG') AS drug_trials,
       count(*) FILTER (kind = 'BIOLOGICAL') AS biological_trials,
       count(*) FILTER (kind = 'RADIATION') AS radiation_trials,
       count(*) FILTER (kind = 'PROCEDURE') AS procedure_trials,
       count(*) AS total_trials
FROM starts GROUP BY ALL ORDER BY ALL
