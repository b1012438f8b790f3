-- needs: listed_pages, load_rejects, loadable_studies as studies, table_sponsors, table_conditions
SELECT (SELECT count(*) FROM listed_pages) AS files_found,
       (SELECT count(*) FROM studies) AS total_loaded,
       (SELECT count(*) FROM load_rejects) AS total_skipped,
       (SELECT count(*) FROM table_sponsors) AS unique_sponsors,
       (SELECT count(*) FROM table_conditions) AS unique_conditions
