-- needs: load_rejects, loadable_studies as studies, table_sizes
SELECT * FROM table_sizes UNION ALL SELECT 'rejects', count(*) FROM load_rejects
