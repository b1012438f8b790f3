-- needs: stored_cells
WITH limits (column_name, most) AS (
    VALUES ('nct_id', 20), ('lead_or_collaborator', 20), ('overall_status', 50), ('phase', 50), ('study_type', 50),
           ('primary_intervention_type', 50), ('sponsor_class', 50), ('status', 50), ('country', 100), ('city', 200),
           ('state', 200), ('sponsor_name', 500), ('condition_name', 500)
),
records AS MATERIALIZED (
    SELECT table_name, row_no,
           max(cell) FILTER (column_name = 'nct_id') AS trial,
           (max(cell) FILTER (column_name = 'sponsor_id'))::BIGINT AS sponsor,
           (max(cell) FILTER (column_name = 'condition_id'))::BIGINT AS disease,
           max(cell) FILTER (column_name = 'lead_or_collaborator') AS part,
           max(cell) FILTER (column_name IN ('sponsor_name', 'condition_name')) AS title,
           bool_or(length(cell) > most) AS too_long,
           1 + sum(1 + coalesce(strlen(
               if(cell = '' OR regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', cell)
           ), 0)) AS bytes
    FROM stored_cells LEFT JOIN limits USING (column_name)
    GROUP BY table_name, row_no
),
checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN table_name IN ('trial_sponsors', 'trial_conditions')
             AND row_number() OVER (PARTITION BY table_name, trial, sponsor, disease, part) > 1 THEN 'repeat'
        WHEN title IS NOT NULL
             AND row_number() OVER (PARTITION BY table_name, title ORDER BY sponsor, disease) > 1 THEN 'repeat'
        WHEN too_long THEN 'too_long' END AS fault
    FROM records
),
judged AS (
    SELECT table_name, bytes, coalesce(fault, if(
        (trial NOTNULL AND trial NOT IN (SELECT trial FROM checked WHERE table_name = 'trials' AND fault ISNULL))
        OR (sponsor NOTNULL
            AND sponsor NOT IN (SELECT sponsor FROM checked WHERE table_name = 'sponsors' AND fault ISNULL))
        OR (disease NOTNULL
            AND disease NOT IN (SELECT disease FROM checked WHERE table_name = 'conditions' AND fault ISNULL)),
        'orphan', 'written')) AS outcome
    FROM checked
),
wanted AS (
    FROM unnest(['trials', 'sponsors', 'conditions', 'locations', 'trial_sponsors', 'trial_conditions']) AS t(table_name),
         unnest(['repeat', 'too_long', 'orphan', 'written']) AS o(outcome)
)
SELECT table_name, outcome, count(bytes) AS row_count,
       if(outcome = 'written', coalesce(sum(bytes), 0), NULL)::BIGINT AS byte_count
FROM wanted LEFT JOIN judged USING (table_name, outcome)
GROUP BY table_name, outcome
