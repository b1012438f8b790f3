-- needs: loadable_studies as studies, table_locations
SELECT * FROM table_locations
