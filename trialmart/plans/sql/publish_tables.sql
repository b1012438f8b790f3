-- needs: stored_cells
WITH cells AS MATERIALIZED (FROM stored_cells),
doomed (column_name, cell) AS (
    SELECT 'nct_id', nct_id FROM trials SEMI JOIN removals ON entity = 'trial' AND entity_key = nct_id
    UNION ALL SELECT 'sponsor_id', sponsor_id::VARCHAR
              FROM sponsors SEMI JOIN removals ON entity = 'sponsor' AND entity_key = sponsor_name
    UNION ALL SELECT 'condition_id', condition_id::VARCHAR
              FROM conditions SEMI JOIN removals ON entity = 'condition' AND entity_key = condition_name
),
editions AS (
    SELECT 1 AS edition, * FROM cells
    UNION ALL
    SELECT 2, * FROM cells ANTI JOIN (FROM cells SEMI JOIN doomed USING (column_name, cell)) USING (table_name, row_no)
),
counted AS (
    SELECT edition, table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count
    FROM editions GROUP BY ALL
),
wanted AS (
    SELECT edition, access, table_name, column_name, column_index AS column_no,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
    FROM (VALUES (1), (2)) AS e(edition), (VALUES ('name'), ('path')) AS a(access), duckdb_columns()
    WHERE table_name IN ('trials', 'sponsors', 'conditions', 'locations', 'trial_sponsors', 'trial_conditions')
)
SELECT wanted.*, coalesce(row_count, 0) AS row_count, coalesce(null_count, 0) AS null_count
FROM wanted LEFT JOIN counted USING (edition, table_name, column_name)
