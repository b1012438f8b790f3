-- needs: storable_records as studies, table_sizes
SELECT * FROM table_sizes
